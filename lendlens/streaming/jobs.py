"""Streaming jobs. They reuse the batch operators, so streaming and batch results match.

No job sets a watermark, so late data is never dropped. State is one small row per customer,
date or label, updated from partial aggregates, so a hot key costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlens.columns import APPLICATION_CATEGORIES, CUSTOMER_ID
from lendlens.functions.credit import decision
from lendlens.functions.dates import utc_date
from lendlens.models.release import Release
from lendlens.operators.categories import count_labels
from lendlens.operators.drift import compute_label_drift
from lendlens.operators.gold import build_gold
from lendlens.operators.history import derive_payment_features, compute_payment_totals
from lendlens.operators.score_log import summarize_daily_decisions
from lendlens.operators.silver import build_customer_history, build_silver
from lendlens.policy import DECISION_THRESHOLD, PRODUCTION_MODEL
from lendlens.sources import stages, storage
from lendlens.sources.keyed_table import KeyedTable
from lendlens.sources.tables import Tables, create_local_df
from lendlens.streaming import sinks

PAYMENT_KEY = [CUSTOMER_ID]
DAILY_KEY = ["score_date"]
DRIFT_KEY = ["feature", "label"]
DECISION_SCHEMA = f"{CUSTOMER_ID} bigint, score double, decision string"


def _materialize_static_table(df: DataFrame, stage_dir: str) -> DataFrame:
    """Materialize a static DataFrame on the stream's first start, for reuse across micro-batches and restarts."""
    spark = df.sparkSession
    path = storage.join(stage_dir, "rows")
    if not stages.is_current(spark, stage_dir):
        with stages.publishing(spark, stage_dir):
            storage.store(df, path)
    return spark.read.schema(df.schema).parquet(path)


def score_applications(
    applications: DataFrame,
    tables: Tables,
    release: Release,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a score and decision for each incoming application, using precomputed customer history.

    History is bucketed by customer, so each micro-batch reads only the buckets containing its applicants.
    """
    spark = applications.sparkSession
    history = KeyedTable(spark, storage.join(output_dir, "history"), [CUSTOMER_ID])
    history.replace(build_customer_history(tables), "start")
    score = release.probability(spark, PRODUCTION_MODEL).alias("score")

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        encoded_df = release.preparation.encode(
            build_gold(build_silver(batch_df, [history.read_matching(batch_df)])),
            CUSTOMER_ID,
        )
        decisions_df = encoded_df.select(CUSTOMER_ID, score).withColumn(
            "decision", decision("score", threshold)
        )
        sinks.append_load(decisions_df, load_id, output_dir)

    sinks.append_load(create_local_df(spark, [], DECISION_SCHEMA), "start", output_dir)
    return sinks.apply_batches(
        applications, "append", score_batch, output_dir, interval
    )


def track_payment_features(
    payments: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each customer's payment features and latest load date."""
    totals_df = compute_payment_totals(
        payments, F.max("loaded_at").alias("last_loaded_at")
    )
    features_df = derive_payment_features(
        totals_df, utc_date("last_loaded_at").alias("last_loaded_on")
    )
    return sinks.upsert_rows(features_df, PAYMENT_KEY, output_dir, interval)


def track_daily_decisions(
    score_log: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the decision volume and approval rate for each date."""
    return sinks.upsert_rows(
        summarize_daily_decisions(score_log), DAILY_KEY, output_dir, interval, buckets=1
    )


def track_category_drift(
    applications: DataFrame,
    baseline: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track each label's contribution to drift from the baseline.

    Any new row changes every label's share, so each micro-batch overwrites the table (one row per label).
    """
    features = APPLICATION_CATEGORIES
    baseline_counts = _materialize_static_table(
        count_labels(baseline, features), storage.join(output_dir, "baseline")
    )
    table = sinks.get_result_table(baseline.sparkSession, output_dir, DRIFT_KEY)

    def write_drift(current_counts: DataFrame, load_id: str) -> None:
        table.replace(
            compute_label_drift(baseline_counts, current_counts, len(features)), load_id
        )

    write_drift(baseline_counts.limit(0), "start")
    return sinks.apply_batches(
        count_labels(applications, features),
        "complete",
        write_drift,
        output_dir,
        interval,
    )
