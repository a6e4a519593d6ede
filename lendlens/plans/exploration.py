"""Exploratory data analysis queries over the applicant data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendlens.columns import (
    APPLICATION_CATEGORIES,
    CATEGORY_FEATURES,
    NUMERIC_FEATURES,
    TARGET,
    TRAIN,
)
from lendlens.functions.credit import is_labelled
from lendlens.operators import audits, correlation, drift, exploration
from lendlens.operators.applications import with_application_features
from lendlens.operators.gold import segment_applicants
from lendlens.operators.roll_rates import compute_roll_rates
from lendlens.operators.vintages import get_originations, compute_vintage_curves
from lendlens.plans import inputs


def gold_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the gold layer: row counts per split, and each column's type, role and null rate."""
    return exploration.column_profile(inputs.gold(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the class imbalance between defaults and repayments."""
    return exploration.class_distribution(
        inputs.tables(spark, data_dir)["application_train"]
    )


def median_debt_to_income_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median debt-to-income ratio for each target class."""
    applications = with_application_features(
        inputs.tables(spark, data_dir)["application_train"]
    )
    medians = exploration.median_by_class(applications, col("debt_to_income"))
    return medians.withColumnsRenamed(
        {"value_count": "ratio_count", "median": "median_debt_to_income"}
    )


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 numeric features most strongly correlated with default."""
    return correlation.compute_target_correlations(
        inputs.gold(spark, data_dir, [TRAIN]), NUMERIC_FEATURES
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the target to identify redundant features."""
    train = inputs.gold(spark, data_dir, [TRAIN]).withColumn(
        TARGET, when(is_labelled(), col(TARGET))
    )
    return correlation.compute_correlation_matrix(train, [TARGET, *NUMERIC_FEATURES])


def default_rate_by_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and credit exposure for every combination of risk bands and flags."""
    return exploration.default_rate_by_segment(
        segment_applicants(inputs.tables(spark, data_dir), [TRAIN])
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and default rate for each value of every categorical application column."""
    applications = inputs.tables(spark, data_dir)["application_train"]
    return exploration.default_rate_by_label(applications, APPLICATION_CATEGORIES)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value (IV) of each of the 72 features."""
    return drift.compute_information_values(
        inputs.load_materialized_gold(spark, data_dir),
        NUMERIC_FEATURES,
        CATEGORY_FEATURES,
    )


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between delinquency statuses for bureau loans."""
    return compute_roll_rates(inputs.tables(spark, data_dir)["bureau_balance"])


def vintage_default_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative arrears and defaults on the lender's own loans by origination month and months on book."""
    tables = inputs.tables(spark, data_dir)
    loans = get_originations(
        tables["previous_application"], tables["application_dates"]
    )
    return compute_vintage_curves(loans, tables["pos_cash_balance"])


def false_zero_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zeros that gold replaces with null, split into missing history and true zeros."""
    return audits.audit_false_zeros(inputs.tables(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of all numeric features in a single scan of the training split."""
    return exploration.estimated_quartiles(
        inputs.gold(spark, data_dir, [TRAIN]), NUMERIC_FEATURES
    )
