"""Applicant layers (silver, gold), stored as one Parquet directory per split."""

from collections.abc import Mapping
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lendlens.columns import CUSTOMER_ID, SPLIT, SPLITS, TARGET, TEST, TRAIN
from lendlens.session import run_in_parallel
from lendlens.sources import stages, storage

FileCounts = Mapping[str, int | None]

DEFAULT_FILES: FileCounts = MappingProxyType({TRAIN: 20, TEST: 10})


def write_layer(
    df: DataFrame, folder: str, files: FileCounts = DEFAULT_FILES
) -> dict[str, int]:
    """Overwrite both splits of a layer, dropping the target from test, and return the written row counts.

    Each split is written as exactly the requested number of files, regardless of size. If no count is given, the
    existing partitions are written without a shuffle, which is preferable for very large data.
    """
    spark = df.sparkSession

    def write_split(split: str) -> int:
        path = storage.join(folder, split)
        num_files = files.get(split)
        split_df = df.filter(col(SPLIT) == split).drop(
            SPLIT, *([TARGET] if split == TEST else [])
        )
        stored_df = storage.store(
            split_df.repartition(num_files, CUSTOMER_ID) if num_files else split_df,
            path,
        )
        if num_files:
            # Spark writes no file for an empty partition, so pad the output with empty files.
            for _ in range(
                sum(
                    name.endswith(".parquet")
                    for name in storage.list_names(spark, path)
                ),
                num_files,
            ):
                stored_df.limit(0).write.mode("append").parquet(path)
        return stored_df.count()

    return dict(
        zip(
            SPLITS,
            run_in_parallel(spark, [partial(write_split, split) for split in SPLITS]),
            strict=True,
        )
    )


def read_split(spark: SparkSession, folder: str, split: str) -> DataFrame:
    """Read one split of a completed layer, as stored."""
    stages.require_finished(spark, folder, [split])
    return spark.read.parquet(storage.join(folder, split))


def read_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union both splits of a completed layer, adding a `split` column. Test rows have a null target."""
    train_df, test_df = (
        read_split(spark, folder, split).select(lit(split).alias(SPLIT), "*")
        for split in SPLITS
    )
    return train_df.unionByName(test_df, allowMissingColumns=True)
