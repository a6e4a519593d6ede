"""Raw data ingestion and data quality checks that run before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from lendlens.jobs.deliveries import ingest_lines
from lendlens.jobs.layers import build_bronze, export_csv
from lendlens.operators import audits
from lendlens.operators.intake import infer_types
from lendlens.plans import inputs
from lendlens.sources.storage import scratch_folder, make_temp_path


def bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw tables as CSV, load those files into bronze, and return control totals per column."""
    with scratch_folder(spark, "csv") as staging_dir:
        export_csv(spark, inputs.tables(spark, data_dir), staging_dir)
        return build_bronze(
            spark, staging_dir, output or make_temp_path(spark, "bronze")
        )


def application_csv_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the application CSV lines and return each line's status, with typed columns for valid lines."""
    lines = inputs.tables(spark, data_dir)["application_csv_lines"]
    accepted, quarantined = ingest_lines(
        lines, output or make_temp_path(spark, "intake")
    )
    return accepted.unionByName(quarantined, allowMissingColumns=True).drop(
        "received_at", "line_text"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift."""
    return infer_types(inputs.tables(spark, data_dir)["application_csv_lines"])


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, the maximum key and orphaned history records for each raw table."""
    return audits.audit_raw_keys(inputs.tables(spark, data_dir))
