"""Named queries that run a streaming job over the available files and return its result table.

Rerunning with the same `output` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from lendlens.models.release import build_release_from_tables
from lendlens.plans import inputs
from lendlens.policy import PRODUCTION_MODEL
from lendlens.sources.storage import make_temp_path
from lendlens.streaming import jobs, sinks


def stream_application_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return scores and decisions for incoming applications, using the stored production model."""
    tables = inputs.tables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "scoring-stream")
    release = build_release_from_tables(tables, [PRODUCTION_MODEL])
    jobs.score_applications(
        tables.stream("application_test"), tables, release, output_dir
    ).awaitTermination()
    return sinks.read_appended_rows(spark, output_dir)


def stream_installment_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's payment behaviour features from the payment stream."""
    tables = inputs.tables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "payment-stream")
    jobs.track_payment_features(
        tables.stream("installments_payments"), output_dir
    ).awaitTermination()
    return sinks.get_result_table(spark, output_dir, jobs.PAYMENT_KEY).read()


def stream_daily_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily volume and approval rate from the score stream, compared with the approval target."""
    tables = inputs.tables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "decision-stream")
    jobs.track_daily_decisions(
        tables.stream("score_history"), output_dir
    ).awaitTermination()
    return sinks.get_result_table(spark, output_dir, jobs.DAILY_KEY).read()


def stream_category_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each label's contribution to drift between incoming applications and the training population."""
    tables = inputs.tables(spark, data_dir)
    output_dir = output or make_temp_path(spark, "drift-stream")
    jobs.track_category_drift(
        tables.stream("application_test"), tables["application_train"], output_dir
    ).awaitTermination()
    return sinks.get_result_table(spark, output_dir, jobs.DRIFT_KEY).read()
