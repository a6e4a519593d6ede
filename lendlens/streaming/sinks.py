"""Idempotent sinks that let a stream stop and resume without losing or duplicating rows.

Each stream has its own output directory with its result (`table`) and checkpoint (`progress`). Without a
trigger `interval` it processes the available data and stops; with one it keeps running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendlens.sources import storage
from lendlens.sources.keyed_table import KeyedTable
from lendlens.sources.tables import create_local_df


def get_table_path(output_dir: str) -> str:
    """Return the path of the result table in a stream's output directory."""
    return storage.join(output_dir, "table")


def get_result_table(
    spark: SparkSession,
    output_dir: str,
    keys: Sequence[str],
    buckets: int | None = None,
) -> KeyedTable:
    """Return the keyed result table in a stream's output directory."""
    return KeyedTable(spark, get_table_path(output_dir), keys, buckets)


def apply_batches(
    stream_df: DataFrame,
    mode: str,
    handler: Callable[[DataFrame, str], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its load ID. The handler must be idempotent per load ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Spark only updates its state if the batch is evaluated, so force it even for an already written replay.
            batch_df.persist().count()
            handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", storage.join(output_dir, "progress")
    ).start()


def append_load(df: DataFrame, load_id: str, output_dir: str) -> None:
    """Append the rows to the stream's Parquet table as one partition, which is overwritten on replay."""
    df.write.mode("overwrite").parquet(
        storage.join(get_table_path(output_dir), f"load={load_id}")
    )


def read_appended_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all rows appended to the stream's result table."""
    return spark.read.parquet(get_table_path(output_dir)).drop("load")


def upsert_rows(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table with one row per key; each micro-batch writes only changed keys."""
    spark = aggregated_df.sparkSession
    table = get_result_table(spark, output_dir, keys, buckets)
    table.replace(create_local_df(spark, [], aggregated_df.schema), "start")
    return apply_batches(aggregated_df, "update", table.upsert, output_dir, interval)
