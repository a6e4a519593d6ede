"""Input loaders shared by the query modules.

Gold rows are derived from the raw tables, and the release is read from the same directory. If `data_dir`
is the root of an end-to-end run, that run's published gold layer and models are used instead.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.columns import SPLIT, SPLITS, TEST, TRAIN
from lendlens.models.release import Release, load_release
from lendlens.operators.gold import build_gold_for_subset, build_gold_from_raw
from lendlens.policy import PRODUCTION_MODEL
from lendlens.session import run_in_parallel, apply_performance_settings
from lendlens.sources import stages, storage
from lendlens.sources.layers import read_layer, read_split, write_layer
from lendlens.sources.tables import TableFolder


def _find_published_stage(spark: SparkSession, data_dir: str, stage: str) -> str | None:
    folder = storage.join(data_dir, stage)
    return (
        folder
        if storage.exists(spark, storage.join(folder, stages.STATUS_FILE))
        else None
    )


def tables(spark: SparkSession, data_dir: str) -> TableFolder:
    """Open the input tables in `data_dir` with the session tuned for wide rows."""
    return TableFolder(apply_performance_settings(spark), data_dir)


def gold(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return gold rows for a single scan. Unused columns are pruned and never computed."""
    if folder := _find_published_stage(spark, data_dir, "gold"):
        return read_layer(apply_performance_settings(spark), folder).filter(
            col(SPLIT).isin(*splits)
        )
    return build_gold_from_raw(tables(spark, data_dir), splits)


def load_gold_subset(
    spark: SparkSession,
    data_dir: str,
    split: str,
    selector: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Load gold rows for a small subset of applicants, chosen by `selector` on ID and target before aggregation."""
    if folder := _find_published_stage(spark, data_dir, "gold"):
        gold_df = read_split(apply_performance_settings(spark), folder, split)
        return selector(gold_df).select(gold_df.columns)
    raw_tables = tables(spark, data_dir)
    return build_gold_for_subset(
        storage.materialize_as_parquet(
            selector(raw_tables[f"application_{split}"]), "chosen"
        ),
        raw_tables,
    )


def load_materialized_gold(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = (TRAIN,)
) -> DataFrame:
    """Return gold rows for repeated scans, materializing them as Parquet unless already published."""
    gold_df = gold(spark, data_dir, splits)
    return (
        gold_df
        if _find_published_stage(spark, data_dir, "gold")
        else storage.materialize_as_parquet(gold_df, "gold")
    )


@contextmanager
def cached_gold(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = (TRAIN,)
) -> Iterator[DataFrame]:
    """Yield gold rows for repeated scans, cached unless published. Only derived results should outlive the block."""
    gold_df = gold(spark, data_dir, splits)
    with (
        nullcontext()
        if _find_published_stage(spark, data_dir, "gold")
        else storage.cached(gold_df)
    ):
        yield gold_df


@contextmanager
def gold_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a gold layer path. If none is published, build one without writing silver and delete it on exit."""
    if folder := _find_published_stage(
        apply_performance_settings(spark), data_dir, "gold"
    ):
        yield folder
        return
    with storage.scratch_folder(spark, "gold") as folder:
        with stages.publishing(spark, folder), storage.cached(
            gold(spark, data_dir)
        ) as gold_df:
            write_layer(gold_df, folder, files={})
        yield folder


def get_release_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the directory containing the stored release."""
    return _find_published_stage(spark, data_dir, "models") or data_dir


def release(
    spark: SparkSession, data_dir: str, models: Sequence[str] = (PRODUCTION_MODEL,)
) -> Release:
    """Load the stored release with only the specified models."""
    return load_release(spark, get_release_folder(spark, data_dir), models)


def load_gold_and_release(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = (PRODUCTION_MODEL,),
    splits: Sequence[str] = (TEST,),
) -> tuple[DataFrame, Release]:
    """Plan the gold DataFrame (new applicants by default) and load the release in parallel."""
    loaders = [
        partial(gold, spark, data_dir, splits),
        partial(release, spark, data_dir, models),
    ]
    gold_df, loaded_release = run_in_parallel(spark, loaders)
    return gold_df, loaded_release
