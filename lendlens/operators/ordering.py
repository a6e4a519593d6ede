"""Order-dependent calculations that avoid sorting an entire group in a single task.

A running total over a model's scores or a feature's values would normally use one window partition.
Instead, each group is range-partitioned into slices that are summed independently. Only the slice
totals, roughly one per shuffle partition, are combined in a single task.
"""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lendlens.sources.storage import checkpoint_reliably
from lendlens.sources.tables import create_local_df

SLICE = "slice"

Cuts = Mapping[Hashable, Sequence[float]]


def with_bin(
    df: DataFrame, group_col: str, value_col: str, cuts: Cuts, output_col: str
) -> DataFrame:
    """Add a bin index: the number of the group's ascending cut points strictly below the value, or 0 for null.

    Uses a binary search, unrolled to stay within whole-stage code generation.
    """
    schema = (
        StructType()
        .add(group_col, df.schema[group_col].dataType)
        .add("cuts", ArrayType(DoubleType()))
    )
    cuts_df = create_local_df(df.sparkSession, cuts.items(), schema)
    binned_df = df.join(broadcast(cuts_df), group_col, "left").withColumn(
        output_col, lit(0)
    )
    max_cut_count = max(map(len, cuts.values()), default=0)
    for step in (1 << power for power in reversed(range(max_cut_count.bit_length()))):
        binned_df = binned_df.withColumn(
            output_col,
            expr(
                f"{output_col} + if(get(cuts, {output_col} + {step - 1}) < {value_col}, {step}, 0)"
            ),
        )
    return binned_df.drop("cuts")


def with_slice(df: DataFrame, group_col: str, order_by: Column | str) -> DataFrame:
    """Range-partition by `group_col` and `order_by`, and add the partition ID as `slice`.

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed before use.
    """
    return checkpoint_reliably(
        df.repartitionByRange(group_col, order_by).withColumn(
            SLICE, spark_partition_id()
        )
    )


def with_running_totals(
    df: DataFrame, group_col: str, order_by: Column | str, count_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total `<name>_so_far` and a group total `<name>_in_all` for each count column.

    Rows are ordered by `order_by`, which must be unique within each group. Call `with_slice` first
    unless the groups are known to be small.
    """
    running_frame = (Window.unboundedPreceding, 0)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    def with_window_totals(input_df: DataFrame, sort_col: Column | str) -> DataFrame:
        group_window = Window.partitionBy(group_col).orderBy(sort_col)
        return input_df.withColumns(
            {
                f"{name}_so_far": F.sum(name).over(
                    group_window.rowsBetween(*running_frame)
                )
                for name in count_cols
            }
            | {
                f"{name}_in_all": F.sum(name).over(
                    group_window.rowsBetween(*full_frame)
                )
                for name in count_cols
            }
        )

    if SLICE not in df.columns:
        return with_window_totals(df, order_by)
    slice_totals_df = with_window_totals(
        df.groupBy(group_col, SLICE).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        ),
        SLICE,
    )
    offsets_df = slice_totals_df.selectExpr(
        group_col,
        SLICE,
        *(f"{name}_so_far - {name} AS {name}_so_far" for name in count_cols),
        *(f"{name}_in_all" for name in count_cols),
    )
    slice_window = (
        Window.partitionBy(group_col, SLICE)
        .orderBy(order_by)
        .rowsBetween(*running_frame)
    )
    # Every row has a match, but the left join stops Spark from broadcasting `df` instead of the offsets.
    return df.join(offsets_df, [group_col, SLICE], "left").withColumns(
        {
            f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(slice_window)
            for name in count_cols
        }
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a 1-based `rank_no`."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order_by)))
    )
