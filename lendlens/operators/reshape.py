"""Reshape DataFrames between wide format, long format (one row per feature) and array columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode_outer

from lendlens.columns import AMOUNTS, APPLICATION_CATEGORIES, EXT_SOURCES
from lendlens.functions import sql
from lendlens.functions.text import to_category_label, string_array
from lendlens.sources.tables import create_local_df

POSITION = "position"
PACKED_COLUMNS = {
    "amounts": AMOUNTS,
    "ext_sources": EXT_SOURCES,
    "app_categories": APPLICATION_CATEGORIES,
}


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_double_array(col_names: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return expr(sql.array_expr(f"double({sql.name(name)})" for name in col_names))


def explode_values(
    df: DataFrame, array_col: Column | str, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode a non-empty array into one row per element, with its 0-based `position` and its `value`."""
    # Plain posexplode would make the optimizer evaluate the array twice, once to check that it is non-empty.
    return df.select(
        *passthrough_cols, posexplode_outer(array_col).alias(POSITION, "value")
    )


def name_at_position(names: Sequence[str]) -> Column:
    """Look up the name at an exploded row's `position`."""
    return string_array(names)[col(POSITION)]


def unpivot_labels(
    df: DataFrame, features: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot categorical columns into rows of `feature` (the column name) and `label`."""
    exploded_df = explode_values(df, array(*features), *passthrough_cols)
    return exploded_df.select(
        *passthrough_cols,
        name_at_position(features).alias("feature"),
        to_category_label("value").alias("label"),
    )


def fill_missing_keys(
    keys: Sequence[str], key_col: str, report_df: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Left-join `keys` to the report so every key has a row, filling nulls in the `zero` columns with 0."""
    keys_df = create_local_df(report_df.sparkSession, zip(keys), f"{key_col} string")
    return keys_df.join(report_df, key_col, "left").fillna(0, list(zero))


def pack_columns(df: DataFrame) -> DataFrame:
    """Pack amounts, external scores and application categories into three array columns for compact display."""
    array_expr_by_first_col = {
        cols[0]: f"{sql.array_expr(cols)} AS {name}"
        for name, cols in PACKED_COLUMNS.items()
    }
    cols_to_drop = {name for cols in PACKED_COLUMNS.values() for name in cols[1:]}
    return df.selectExpr(
        *(
            array_expr_by_first_col.get(name, sql.name(name))
            for name in df.columns
            if name not in cols_to_drop
        )
    )
