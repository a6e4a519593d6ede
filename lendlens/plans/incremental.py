"""Incremental updates to stored tables. Reruns with the same `output` are idempotent."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.jobs.deliveries import ApplicationTable, ingest_lines
from lendlens.jobs.delivery_decisions import update_delivery_decisions
from lendlens.jobs.feature_store import GoldStore, PaymentFeatures
from lendlens.operators.reshape import pack_columns
from lendlens.plans import inputs
from lendlens.session import apply_performance_settings
from lendlens.sources import storage
from lendlens.sources.tables import Tables

CUTOFF = datetime(2024, 12, 1, tzinfo=timezone.utc)


def _split_payments_at_cutoff(
    tables: Tables, cutoff: datetime
) -> tuple[DataFrame, DataFrame, str]:
    """Return the payments loaded before the cutoff, those loaded at or after it, and a batch ID for the latter."""
    payments = tables["installments_payments"]
    is_before_cutoff = col("loaded_at") < cutoff
    return (
        payments.filter(is_before_cutoff),
        payments.filter(~is_before_cutoff),
        f"since-{cutoff:%Y%m%dT%H%M%S}",
    )


def application_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected applications from the delivered files and return the applications to score."""
    tables = inputs.tables(spark, data_dir)
    output_dir = output or storage.make_temp_path(spark, "applications")
    table = ApplicationTable(spark, storage.join(output_dir, "applications"))
    table.start(tables["application_test"])
    accepted, _ = ingest_lines(
        tables["application_csv_lines"], storage.join(output_dir, "intake")
    )
    table.merge(accepted)
    return table.read().drop("received_at")


def delivery_decision_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the delivered files and return each applicant's current decision and main reason, flagging reversals."""
    release_dir = inputs.get_release_folder(spark, data_dir)
    output_dir = output or storage.make_temp_path(spark, "decisions")
    return update_delivery_decisions(
        apply_performance_settings(spark), data_dir, data_dir, release_dir, output_dir
    ).drop("reasons")


def installment_features_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build payment features as of the cutoff, then merge later payments as a single incremental batch."""
    initial_payments, new_payments, batch_id = _split_payments_at_cutoff(
        inputs.tables(spark, data_dir), cutoff
    )
    features = PaymentFeatures(
        spark, output or storage.make_temp_path(spark, "payment-features")
    )
    features.start(initial_payments)
    features.merge(new_payments, batch_id)
    return features.read()


def gold_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Build the gold feature store as of the cutoff, then refresh the applicants with later payments."""
    tables = inputs.tables(spark, data_dir)
    initial_payments, new_payments, batch_id = _split_payments_at_cutoff(tables, cutoff)
    store = GoldStore(spark, output or storage.make_temp_path(spark, "gold-store"))
    store.start(tables, initial_payments)
    store.refresh(new_payments, batch_id)
    return pack_columns(store.read())
