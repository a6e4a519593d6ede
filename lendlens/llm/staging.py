"""Staging tables, stored in the shared checkpoint directory so they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendlens.session import ship_package
from lendlens.sources import storage

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialise_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise `df` as Parquet that outlives any staging context, so the result is safe to return to callers."""
    with releasing_shuffles(df.sparkSession):
        return storage.materialize_as_parquet(df, purpose)


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a staging table and reads it back. Tables are deleted on exit.

    Besides truncating lineage, this lets Spark split a skewed key in a later join, which it cannot do when one side
    comes directly from an aggregation on that key.
    """
    ship_package(spark)
    step_counter = itertools.count()
    with storage.scratch_folder(spark, purpose) as staging_dir:

        def stage(df: DataFrame) -> DataFrame:
            with releasing_shuffles(spark):
                return storage.store(
                    df, storage.join(staging_dir, f"step-{next(step_counter)}")
                )

        yield stage
