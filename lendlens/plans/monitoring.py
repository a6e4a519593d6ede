"""Monitoring queries for feature drift, score drift, model performance and fairness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.columns import APPLICATION_CATEGORIES, NUMERIC_FEATURES, SPLIT, TRAIN
from lendlens.jobs.monitoring import compute_input_coverage, record_score_drift
from lendlens.operators import drift
from lendlens.operators.score_log import logged_score, compute_monthly_ranking_metrics
from lendlens.operators.thresholds import outcomes_by_group
from lendlens.plans import inputs
from lendlens.policy import PRODUCTION_MODEL
from lendlens.sources.storage import checkpoint_reliably, make_temp_path


def numeric_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) between training and new applicants."""
    gold = checkpoint_reliably(
        inputs.gold(spark, data_dir).select(SPLIT, *NUMERIC_FEATURES)
    )
    return drift.compute_numeric_psi(gold, col(SPLIT) == TRAIN, NUMERIC_FEATURES)


def category_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each categorical application column, including values unseen in training."""
    tables = inputs.tables(spark, data_dir)
    return drift.compute_category_psi(
        tables["application_train"], tables["application_test"], APPLICATION_CATEGORIES
    )


def monthly_score_psi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's monthly score PSI against its first month and write it to a monitoring table."""
    score_log = inputs.tables(spark, data_dir)["score_history"]
    return record_score_drift(score_log, output or make_temp_path(spark, "score-drift"))


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly ranking metrics to detect performance degradation from drift."""
    return compute_monthly_ranking_metrics(
        inputs.tables(spark, data_dir)["score_history"]
    )


def release_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored release against current data for missing or unused features and imputed or unseen values."""
    gold, release = inputs.load_gold_and_release(spark, data_dir, models=())
    return compute_input_coverage(gold, release.preparation)


def approval_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's approval and error rates by gender."""
    scored = inputs.tables(spark, data_dir)["score_history"].withColumn(
        "score", logged_score(PRODUCTION_MODEL)
    )
    return outcomes_by_group(
        scored.withColumnRenamed("code_gender", "gender"), "gender"
    )
