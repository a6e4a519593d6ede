"""Pearson correlations over pairwise complete observations. The result is null if either column is constant."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    isnotnull,
    signum,
    sqrt,
    var_pop,
    when,
)

from lendlens.columns import TARGET
from lendlens.functions.credit import is_labelled
from lendlens.functions.numeric import safe_divide
from lendlens.functions.text import string_array
from lendlens.operators.ordering import rank_top_n
from lendlens.operators.reshape import (
    POSITION,
    to_double_array,
    explode_values,
    name_at_position,
)
from lendlens.session import ship_package

# Bounds task memory to a few copies of this many values, regardless of partition size and Arrow batch size.
_VALUES_PER_BLOCK = 600_000
_MOMENTS = (
    "rows",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)


def _pearson(
    cross_products: Column, squares_a: Column, squares_b: Column, both_vary: Column
) -> Column:
    """Compute Pearson's r. `both_vary` should compare min and max, as rounding can give constants a tiny variance."""
    correlation = safe_divide(cross_products, sqrt(squares_a) * sqrt(squares_b))
    return when(
        both_vary,
        when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation),
    )


def compute_target_correlations(
    df: DataFrame, features: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the top features' signed correlations with default on labelled rows, ranked by absolute value."""
    pairs_df = explode_values(
        df.filter(is_labelled()), to_double_array(features), TARGET
    ).filter(isnotnull("value"))
    both_vary = (F.min("value") < F.max("value")) & (F.min(TARGET) < F.max(TARGET))
    correlations_df = pairs_df.groupBy(POSITION).agg(
        name_at_position(features).alias("feature"),
        _pearson(
            covar_pop("value", TARGET), var_pop("value"), var_pop(TARGET), both_vary
        ).alias("correlation"),
        count("*").alias("pair_count"),
    )
    sort_keys = [F.round(F.abs("correlation"), 10).desc(), "feature"]
    top_df = rank_top_n(
        correlations_df.filter(isnotnull("correlation")), sort_keys, limit
    )
    return top_df.select("feature", "rank_no", "correlation", "pair_count")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_per_block = max(1, _VALUES_PER_BLOCK // batch.num_columns)
        yield from (
            batch.slice(offset, rows_per_block)
            for offset in range(0, len(batch), rows_per_block)
        )


def _compute_block_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the central moments of every column pair for each block of rows, using four matrix products."""
    for block in _blocks(batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in block.columns]
        )
        not_null = ~np.isnan(values)
        # Centre on the median, which is robust to outliers such as pooled accounts, to limit numerical cancellation.
        medians = np.nanmedian(
            np.where(not_null.any(axis=1, keepdims=True), values, 0),
            axis=1,
            keepdims=True,
        )
        centred = np.where(not_null, values - medians, 0)
        mask = not_null.astype(float)
        pair_counts = mask @ mask.T
        sums = centred @ mask.T
        offsets = sums / np.maximum(pair_counts, 1)
        squares = np.square(centred) @ mask.T - sums * offsets
        cross_products = centred @ centred.T - sums * offsets.T

        null_patterns = [np.packbits(row_mask).tobytes() for row_mask in not_null]
        bounds = {}
        for pattern, row_mask in dict(
            zip(null_patterns, not_null, strict=True)
        ).items():
            subset = values.compress(row_mask, axis=1)
            bounds[pattern] = np.fmin.reduce(subset, 1, initial=np.inf), np.fmax.reduce(
                subset, 1, initial=-np.inf
            )
        mins, maxs = np.stack([bounds[pattern] for pattern in null_patterns], axis=-1)

        means = medians + offsets
        stats = (
            pair_counts,
            means,
            means.T,
            squares,
            squares.T,
            cross_products,
            mins,
            maxs,
            mins.T,
            maxs.T,
        )
        a, b = np.nonzero(np.triu(pair_counts, 1))
        yield pa.record_batch(
            [a, b, *(stat[a, b] for stat in stats)], names=["a", "b", *_MOMENTS]
        )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation and observation count for each column pair, with its names in ascending order.

    Tasks aggregate blocks of rows into per-pair moments, so the input is scanned once and no raw rows are shuffled.
    """
    column_names = sorted(columns)
    ship_package(df.sparkSession)
    schema = ", ".join(
        ["a bigint", "b bigint", *(f"{name} double" for name in _MOMENTS)]
    )
    moments_df = df.selectExpr(
        *(f"double({name})" for name in column_names)
    ).mapInArrow(_compute_block_moments, schema)
    return _merged(moments_df, column_names)


def _merged(moments_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    pair_window = Window.partitionBy("a", "b")
    weight = col("rows")
    global_means = {
        side: F.sum(weight * col(f"mean_{side}")).over(pair_window)
        / F.sum(weight).over(pair_window)
        for side in "ab"
    }
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}") - mean for side, mean in global_means.items()
    }
    all_pairs_df = moments_df.sparkSession.range(
        1, len(column_names), numPartitions=1
    ).selectExpr("explode(sequence(0, id - 1)) AS a", "id AS b", "0D AS rows")

    def merge_moment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            col(moment_col) + weight * col(f"gap_{left}") * col(f"gap_{right}")
        )

    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    sums = (
        merge_moment("products", "a", "b"),
        merge_moment("squares_a", "a", "a"),
        merge_moment("squares_b", "b", "b"),
    )
    return (
        moments_df.withColumns(mean_deltas)
        .unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy(
            *(
                string_array(column_names)[col(side).cast("int")].alias(
                    f"column_{side}"
                )
                for side in "ab"
            )
        )
        .agg(
            F.sum(weight).cast("bigint").alias("pair_count"),
            _pearson(*sums, both_vary).alias("correlation"),
        )
    )
