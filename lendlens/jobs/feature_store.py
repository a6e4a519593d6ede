"""Feature tables that are updated incrementally from new payments, without rescanning earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from lendlens.columns import CUSTOMER_ID, INSTALLMENT_FEATURES, SPLIT
from lendlens.jobs.deliveries import INSERTED, KEPT, UPDATED
from lendlens.operators.applications import applicants
from lendlens.operators.gold import build_gold
from lendlens.operators.history import (
    PAYMENT_TOTAL_AGGS,
    derive_payment_features,
    compute_payment_totals,
)
from lendlens.operators.silver import build_history_summaries, build_silver
from lendlens.sources import storage
from lendlens.sources.keyed_table import KeyedTable
from lendlens.sources.tables import Tables

_INITIAL_LOAD = "start"


class PaymentFeatures:
    """Per-customer payment features, stored with the additive totals they are derived from."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = KeyedTable(spark, table_dir, [CUSTOMER_ID])

    def start(self, payments_df: DataFrame) -> None:
        """Write features for the initial payments, unless the table is already initialized."""
        totals_df = compute_payment_totals(payments_df).withColumn("origin", lit(KEPT))
        self._table.replace(self._rows(totals_df), _INITIAL_LOAD)

    def merge(self, payments_df: DataFrame, load_id: str) -> None:
        """Add a batch of payments to the per-customer totals. Each `load_id` is applied only once."""
        if self._table.has_applied(load_id):
            return
        batch_totals_df = storage.checkpoint_reliably(
            compute_payment_totals(payments_df)
        )
        existing_df = self._table.read_matching(batch_totals_df).select(
            CUSTOMER_ID, struct("origin", *PAYMENT_TOTAL_AGGS).alias("stored")
        )
        totals_df = (
            batch_totals_df.join(existing_df, CUSTOMER_ID, "left")
            .withColumns(
                {
                    name: expr(f"{name} + coalesce(stored.{name}, 0)")
                    for name in PAYMENT_TOTAL_AGGS
                }
            )
            .withColumn(
                "origin",
                when(col("stored.origin").isin(KEPT, UPDATED), UPDATED).otherwise(
                    INSERTED
                ),
            )
        )
        self._table.upsert(self._rows(totals_df), load_id)

    def read(self) -> DataFrame:
        """Return the current features. `origin` is 'kept', 'updated' or 'inserted', relative to the initial load."""
        return self._table.read().drop(*PAYMENT_TOTAL_AGGS)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current features for the customers in `keys_df`."""
        return self._table.read_matching(keys_df).drop(*PAYMENT_TOTAL_AGGS)

    @staticmethod
    def _rows(totals_df: DataFrame) -> DataFrame:
        return derive_payment_features(totals_df, "origin", *PAYMENT_TOTAL_AGGS)


class GoldStore:
    """Gold table for the train and test splits. Each batch of payments updates only the affected rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._payments = PaymentFeatures(
            spark, storage.join(base_dir, "payment_features")
        )
        self._table = KeyedTable(
            spark, storage.join(base_dir, "gold"), [CUSTOMER_ID, SPLIT]
        )

    def start(self, tables: Tables, payments_df: DataFrame) -> None:
        """Write the gold table from the raw tables and initial payments, unless it is already initialized."""
        self._payments.start(payments_df)
        payment_features_df = self._payments.read().select(
            CUSTOMER_ID, *INSTALLMENT_FEATURES
        )
        gold_df = build_gold(
            build_silver(
                applicants(tables), build_history_summaries(tables, payment_features_df)
            )
        )
        self._table.replace(gold_df.withColumn("refreshed", lit(False)), _INITIAL_LOAD)

    def refresh(self, payments_df: DataFrame, load_id: str) -> None:
        """Recompute payment-derived features for the batch's applicants, without reading other raw tables.

        Both steps are idempotent per `load_id`, so a rerun recovers from a failure between them.
        """
        self._payments.merge(payments_df, load_id)
        customer_ids_df = storage.checkpoint_reliably(
            payments_df.select(CUSTOMER_ID).distinct()
        )
        payment_features_df = self._payments.read_matching(customer_ids_df).select(
            CUSTOMER_ID, *INSTALLMENT_FEATURES
        )
        updated_df = (
            self._table.read_matching(customer_ids_df)
            .drop(*INSTALLMENT_FEATURES)
            .join(payment_features_df, CUSTOMER_ID)
        )
        self._table.upsert(
            build_gold(updated_df).withColumn("refreshed", lit(True)), load_id
        )

    def read(self) -> DataFrame:
        """Return the current gold rows. `refreshed` flags rows updated since the initial load."""
        return self._table.read()
