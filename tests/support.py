"""Shared test helpers, assertions and brute-force reference implementations."""

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendlens.plans.catalog import discover_queries
from lendlens.plans.definitions import build_sql_definition
from lendlens.sources import storage
from lendlens.sources.schemas import SCHEMAS
from lendlens.sources.tables import create_local_df
from tests.odd_tables import ALL_TABLES


def make_input_table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling omitted columns with null."""
    return create_local_df(
        spark,
        [[row.get(column) for column in SCHEMAS[name].names] for row in rows],
        SCHEMAS[name],
    )


def make_dataframe(spark: SparkSession, columns: pd.DataFrame | dict) -> DataFrame:
    """Create a Spark DataFrame from column data, converting NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(columns), preserve_index=False)
    )


@contextmanager
def running(
    spark: SparkSession, names: Iterable[str], data_dir: str, **options
) -> Iterator[dict[str, Future]]:
    """Run named queries concurrently, since each uses only one core on small tables."""

    def run_query(name: str) -> pa.Table:
        return discover_queries()[name](spark, data_dir, **options).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in names}


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by the given column."""
    return {row[key]: row for row in df.collect()}


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for view in ALL_TABLES:
            conn.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return conn.sql(build_sql_definition(name)).to_arrow_table()


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    exact_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    assert (
        actual.select(exact_cols).schema.types
        == expected.select(exact_cols).schema.types
    )
    sort_keys = [(name, "ascending") for name in exact_cols]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        differences = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _is_close(value, expected_row[name])
        }
        assert not differences, {name: actual_row[name] for name in exact_cols[:3]}


def pairwise_auc(scores, targets) -> float:
    """Compute ROC-AUC by comparing every positive example with every negative example."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    return float(
        (np.sign(scores[targets == 1][:, None] - scores[targets == 0]).mean() + 1) / 2
    )


def reference_average_precision(scores, targets) -> float:
    """Compute average precision using each positive example's score as a threshold."""
    scores, targets = np.asarray(scores), np.asarray(targets)
    return float(
        np.mean([targets[scores >= score].mean() for score in scores[targets == 1]])
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def fail_before_commit(monkeypatch, marker: str):
    """Make a load fail after writing its rows but before committing a file whose path contains `marker`."""
    write_bytes = storage.write_bytes

    def failing_write_bytes(spark, path, *args, **options):
        if marker in path:
            raise InterruptedError
        write_bytes(spark, path, *args, **options)

    monkeypatch.setattr(storage, "write_bytes", failing_write_bytes)
