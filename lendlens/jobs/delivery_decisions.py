"""Maintain a table of current decisions and their reasons from delivered application files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, struct

from lendlens.columns import CUSTOMER_ID
from lendlens.jobs.decisions import saved_threshold
from lendlens.jobs.deliveries import (
    APPLICATION,
    KEPT,
    PRECEDENCE_COLUMNS,
    ApplicationTable,
    ingest_lines,
)
from lendlens.models.attribution import compute_attributions
from lendlens.models.release import Release, load_release
from lendlens.operators.gold import build_gold
from lendlens.operators.silver import build_customer_history, build_silver
from lendlens.policy import DECISION_THRESHOLD, PRODUCTION_MODEL
from lendlens.session import run_in_parallel
from lendlens.sources import storage
from lendlens.sources.keyed_table import KeyedTable
from lendlens.sources.tables import TableFolder, Tables

_INITIAL_LOAD = "start"
_LINEAGE_COLUMNS = ("origin", *PRECEDENCE_COLUMNS)


class DecisionTable:
    """Current decision per applicant. Reasons are stored as an array in the same row, so both update together."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        release: Release,
        threshold: float = DECISION_THRESHOLD,
    ):
        self._applications = ApplicationTable(
            spark, storage.join(base_dir, "applications")
        )
        self._history = KeyedTable(
            spark, storage.join(base_dir, "history"), [CUSTOMER_ID]
        )
        self._decisions = KeyedTable(
            spark, storage.join(base_dir, "decisions"), [CUSTOMER_ID]
        )
        self._release = release
        self._threshold = threshold

    def _decided(self, applications_df: DataFrame, history_df: DataFrame) -> DataFrame:
        gold_df = build_gold(
            build_silver(
                applications_df.select(*APPLICATION.names, *_LINEAGE_COLUMNS),
                [history_df],
            ),
            *_LINEAGE_COLUMNS
        )
        attributions = compute_attributions(
            self._release.preparation.encode(gold_df, CUSTOMER_ID, *_LINEAGE_COLUMNS),
            self._release,
        )
        return attributions.decisions(
            self._release.reasons, self._threshold, keep=_LINEAGE_COLUMNS
        )

    def start(self, tables: Tables) -> None:
        """Aggregate customer history and compute decisions for the initial applications, unless already initialized."""
        if not self._decisions.has_applied(_INITIAL_LOAD):
            self._applications.start(tables["application_test"])
            self._history.replace(build_customer_history(tables), _INITIAL_LOAD)
            decisions_df = self._decided(
                self._applications.read(), self._history.read()
            )
            self._decisions.replace(
                decisions_df.withColumn("earlier_decision", col("decision")),
                _INITIAL_LOAD,
            )

    def merge(self, accepted_df: DataFrame) -> None:
        """Upsert accepted records and score the affected applicants whose decision is missing or stale.

        A decision is stale if it was based on a different source line. This makes late and duplicate files safe,
        and lets a rerun recover from a failure between the two steps.
        """
        self._applications.merge(accepted_df)
        existing_df = self._decisions.read_matching(accepted_df)
        existing_df = existing_df.select(
            CUSTOMER_ID,
            "earlier_decision",
            struct(*PRECEDENCE_COLUMNS).alias("decided_on"),
        )
        current_df = (
            self._applications.read_matching(accepted_df)
            .filter(col("origin") != KEPT)
            .join(existing_df, CUSTOMER_ID, "left")
        )
        stale_df = storage.checkpoint_reliably(
            current_df.filter(
                ~struct(*PRECEDENCE_COLUMNS).eqNullSafe(col("decided_on"))
            )
        )
        decisions_df = self._decided(stale_df, self._history.read_matching(stale_df))
        self._decisions.upsert(
            decisions_df.join(
                stale_df.select(CUSTOMER_ID, "earlier_decision"), CUSTOMER_ID
            )
        )

    def read(self) -> DataFrame:
        """Return current decisions with their main reason and whether a correction overturned the initial decision."""
        main_reason = get("reasons", 0)
        return self._decisions.read().select(
            CUSTOMER_ID,
            "origin",
            "score",
            "decision",
            main_reason["feature"].alias("main_reason"),
            main_reason["reason_text"].alias("reason_text"),
            "earlier_decision",
            coalesce(col("earlier_decision") != col("decision"), lit(False)).alias(
                "overturned"
            ),
            "reasons",
        )


def update_delivery_decisions(
    spark: SparkSession,
    deliveries_dir: str,
    raw_dir: str,
    models_dir: str,
    output_dir: str,
) -> DataFrame:
    """Update the decisions in `output_dir` from the `application_csv_lines` table in `deliveries_dir`.

    The initial applications and history are read from `raw_dir` on the first run only. Invalid lines are written to
    `intake/quarantine`, and decisions use the threshold of the release in `models_dir`.
    """
    table = DecisionTable(
        spark,
        output_dir,
        load_release(spark, models_dir, [PRODUCTION_MODEL]),
        saved_threshold(spark, models_dir),
    )
    tasks = [
        lambda: ingest_lines(
            TableFolder(spark, deliveries_dir)["application_csv_lines"],
            storage.join(output_dir, "intake"),
        ),
        lambda: table.start(TableFolder(spark, raw_dir)),
    ]
    (accepted_df, _), _ = run_in_parallel(spark, tasks)
    table.merge(accepted_df)
    return table.read()
