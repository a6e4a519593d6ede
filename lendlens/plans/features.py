"""Feature queries for individual feature groups and for the full silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.columns import APPLICANT_KEY, CROSS_TABLE_RATIOS, RISK_SEGMENTS
from lendlens.jobs.layers import build_gold, build_silver
from lendlens.operators import history
from lendlens.operators.applications import applicants, with_application_features
from lendlens.operators.gold import (
    FALSE_ZERO_FEATURES,
    repair_false_zeros,
    segment_applicants,
    compute_nullable_features,
)
from lendlens.operators.reshape import pack_columns
from lendlens.plans import inputs
from lendlens.session import apply_performance_settings
from lendlens.sources.layers import read_layer
from lendlens.sources.storage import scratch_folder, make_temp_path


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employment, external score and affordability features for each application."""
    applications = applicants(inputs.tables(spark, data_dir))
    raw_columns = [name for name in applications.columns if name not in APPLICANT_KEY]
    return with_application_features(applications).drop(*raw_columns)


def bureau_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months reported and months past due for each bureau loan."""
    return history.summarize_loan_status(
        inputs.tables(spark, data_dir)["bureau_balance"]
    )


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau loans (loans with other lenders) and their monthly statuses per customer."""
    tables = inputs.tables(spark, data_dir)
    return history.summarize_bureau(tables["bureau"], tables["bureau_balance"])


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late and underpaid installments per customer."""
    return history.summarize_installments(
        inputs.tables(spark, data_dir)["installments_payments"]
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card utilization, balances and payments relative to the minimum due per customer."""
    return history.summarize_cards(
        inputs.tables(spark, data_dir)["credit_card_balance"]
    )


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications, approvals and refusals per customer."""
    return history.summarize_previous_applications(
        inputs.tables(spark, data_dir)["previous_application"]
    )


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point-of-sale and cash loan counts and arrears per customer."""
    return history.summarize_pos_loans(
        inputs.tables(spark, data_dir)["pos_cash_balance"]
    )


def approx_pos_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of point-of-sale and cash loans per customer using bounded memory."""
    return history.estimate_pos_loan_counts(
        inputs.tables(spark, data_dir)["pos_cash_balance"]
    )


def false_zero_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four features for which gold represents missing history as null instead of 0."""
    return repair_false_zeros(history_aware_zero_repair(spark, data_dir))


def history_aware_zero_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four false-zero features, preserving true zeros (e.g. a customer who always paid on the due date)."""
    return compute_nullable_features(inputs.tables(spark, data_dir)).select(
        *APPLICANT_KEY, *FALSE_ZERO_FEATURES
    )


def cross_table_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined delinquency signal and five debt and burden ratios for each applicant."""
    return inputs.gold(spark, data_dir).select(*APPLICANT_KEY, *CROSS_TABLE_RATIOS)


def risk_bins_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three risk flags and the debt and credit-age bands for each applicant."""
    return segment_applicants(inputs.tables(spark, data_dir)).select(
        *APPLICANT_KEY, *RISK_SEGMENTS
    )


def silver_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the silver layer, then read it back."""
    silver_path = output or make_temp_path(spark, "silver")
    build_silver(apply_performance_settings(spark), data_dir, silver_path)
    return pack_columns(read_layer(spark, silver_path))


def gold_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the gold layer from a temporary silver layer, then read it back."""
    gold_path = output or make_temp_path(spark, "gold")
    with scratch_folder(spark, "silver") as silver_path:
        build_silver(apply_performance_settings(spark), data_dir, silver_path, files={})
        build_gold(spark, silver_path, gold_path)
    return pack_columns(read_layer(spark, gold_path))
