"""Exact quantiles by iterative histogram refinement, without collecting or sorting an entire group.

Spark's exact `percentile` gathers every distinct value of a group in one task. Here, the first scan
builds a log-scale histogram with bins about 2% wide to locate the range containing each target rank.
Later scans subdivide only those ranges. Counts are partially aggregated before the shuffle, so
duplicates add no shuffle cost, and four scans handle about ten billion values.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, when

from lendlens.functions import sql
from lendlens.operators.ordering import with_bin
from lendlens.sources.tables import create_local_df

MEDIAN = Fraction(1, 2)
# The range of a double bounds the number of bins; typical data populates a few hundred.
BINS_PER_DOUBLING = 32
SPLITS_PER_RANGE = 256
# Ranges with at most this many values are grouped by exact value, which resolves all their ranks.
MAX_LISTED_VALUES = 4096

_LOG_BIN_EXPR = f"if(value = 0, 0, int(signum(value) * (log2(abs(value)) + 1100) * {BINS_PER_DOUBLING}))"
_RANGE_AGGS = {"least": "min(value)", "greatest": "max(value)", "size": "count(*)"}

RankSelector = Callable[[Mapping[Hashable, int]], Mapping[Hashable, Iterable[int]]]


def get_quantile_levels(parts: int) -> list[Fraction]:
    """Return the quantile levels for `parts` equal-frequency bins, e.g. quartiles for 4 or deciles for 10."""
    return [Fraction(index, parts) for index in range(1, parts)]


def _nearest_rank(level: Fraction, count: int) -> int:
    return max(1, math.ceil(level * count))


def _interpolation_ranks(level: Fraction, count: int) -> tuple[int, int]:
    fractional_rank = level * (count - 1) + 1
    return math.floor(fractional_rank), math.ceil(fractional_rank)


@dataclass
class Quantiles:
    """A group's value count and its values at selected 1-based ranks."""

    count: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def covering(self, level: Fraction) -> float | None:
        """Return the nearest-rank quantile: the smallest value whose cumulative fraction is at least `level`."""
        return self.at_rank[_nearest_rank(level, self.count)] if self.count else None

    def interpolated(self, level: Fraction) -> float | None:
        """Return the quantile at `level`, linearly interpolated between adjacent ranks."""
        if not self.count:
            return None
        lower, upper = (
            self.at_rank[rank] for rank in _interpolation_ranks(level, self.count)
        )
        weight = float(level * (self.count - 1) % 1)
        return lower if lower == upper else lower * (1 - weight) + upper * weight


class _ValueRange(NamedTuple):
    """A contiguous range of a group's values and its target ranks. `before` counts the values below the range."""

    key: Hashable
    band: int
    least: float
    greatest: float
    size: int
    before: int
    ranks: list[int]


def compute_exact_quantiles(
    rows: DataFrame, group_col: str, value: str, levels: Sequence[Fraction]
) -> Mapping[Hashable, Quantiles]:
    """Compute nearest-rank and interpolated quantiles for a small number of groups, such as features or models."""

    def get_required_ranks(count: int) -> set[int]:
        return {
            rank
            for level in levels
            for rank in (
                _nearest_rank(level, count),
                *_interpolation_ranks(level, count),
            )
        }

    values = col(value).cast("double")
    return find_values_at_ranks(
        rows,
        group_col,
        values,
        lambda counts: {
            key: get_required_ranks(count) for key, count in counts.items()
        },
    )


def with_quantile_bin(
    rows: DataFrame,
    baseline_df: DataFrame,
    group_col: str,
    value: str,
    parts: int,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add a 0-based `bin` using the group's quantiles in `baseline_df`. Null values get a null bin.

    Ties share a bin, and a value must exceed a cut point by more than `tolerance` to enter the next bin.
    """
    levels = get_quantile_levels(parts)
    quantiles_by_group = compute_exact_quantiles(baseline_df, group_col, value, levels)
    cuts = {
        key: [quantiles.covering(level) + tolerance for level in levels]
        for key, quantiles in quantiles_by_group.items()
    }
    return with_bin(rows, group_col, value, cuts, "bin").withColumn(
        "bin", when(isnotnull(value), col("bin"))
    )


def find_values_at_ranks(
    rows: DataFrame, group_col: str, value: Column, rank_selector: RankSelector
) -> Mapping[Hashable, Quantiles]:
    """Find each group's finite values at the ranks that `rank_selector` derives from the group sizes.

    Empty groups have a count of 0. The input is scanned multiple times and must be deterministic.
    """
    values = (
        rows.select(group_col, value)
        .toDF("key", "value")
        .filter("abs(double(value)) < double('inf')")
    )
    values = values.withColumn("band", expr(_LOG_BIN_EXPR))
    histogram = (
        values.groupBy("key", "band")
        .agg(*sql.columns(_RANGE_AGGS))
        .toArrow()
        .sort_by("band")
    )

    quantiles_by_group = defaultdict(Quantiles)
    buckets = []
    for bucket in histogram.to_pylist():
        buckets.append(
            _ValueRange(
                **bucket, before=quantiles_by_group[bucket["key"]].count, ranks=[]
            )
        )
        quantiles_by_group[bucket["key"]].count += bucket["size"]
    target_ranks = rank_selector(
        {key: quantiles.count for key, quantiles in quantiles_by_group.items()}
    )
    unassigned_ranks = {
        key: sorted(target_ranks[key], reverse=True) for key in quantiles_by_group
    }
    for bucket in buckets:
        while (
            unassigned_ranks[bucket.key]
            and unassigned_ranks[bucket.key][-1] <= bucket.before + bucket.size
        ):
            bucket.ranks.append(unassigned_ranks[bucket.key].pop())

    unresolved_ranges = _resolve_ranks(buckets, quantiles_by_group)
    while unresolved_ranges:
        unresolved_ranges = _resolve_ranks(
            _split_ranges(values, unresolved_ranges), quantiles_by_group
        )
    return quantiles_by_group


def _resolve_ranks(
    ranges: Iterable[_ValueRange], quantiles_by_group: Mapping[Hashable, Quantiles]
) -> list[_ValueRange]:
    """Record the ranks determined by a range's min or max, and return the ranges with unresolved ranks."""
    unresolved_ranges = []
    for value_range in ranges:
        values_by_rank = quantiles_by_group[value_range.key].at_rank
        for rank in value_range.ranks:
            if rank == value_range.before + 1:
                values_by_rank[rank] = value_range.least
            elif (
                rank == value_range.before + value_range.size
                or value_range.least == value_range.greatest
            ):
                values_by_rank[rank] = value_range.greatest
        if unresolved_ranks := [
            rank for rank in value_range.ranks if rank not in values_by_rank
        ]:
            unresolved_ranges.append(value_range._replace(ranks=unresolved_ranks))
    return unresolved_ranges


def _split_ranges(
    values: DataFrame, ranges: Sequence[_ValueRange]
) -> list[_ValueRange]:
    """Subdivide the ranges (at most one per rank) in one scan and return the subranges containing target ranks."""
    dtypes = dict(values.dtypes)
    schema = "key {key}, band int, low {value}, high {value}, whole bigint, start bigint, ranks array<bigint>"
    ranges_df = broadcast(
        create_local_df(values.sparkSession, ranges, schema.format(**dtypes))
    )
    subrange_expr = f"if(whole <= {MAX_LISTED_VALUES}, value, floor((value - low) / (high - low) * {SPLITS_PER_RANGE})) AS part"
    subranges_df = (
        values.join(ranges_df, ["key", "band"])
        .filter("value BETWEEN low AND high")
        .groupBy("key", "start", expr(subrange_expr))
        .agg(*sql.columns(_RANGE_AGGS))
    )
    range_window = (
        Window.partitionBy("key", "start")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates_df = (
        subranges_df.withColumn(
            "before", col("start") + F.sum("size").over(range_window) - col("size")
        )
        .join(ranges_df, ["key", "start"])
        .filter("before < array_max(ranks) AND before + size >= array_min(ranks)")
        .withColumn(
            "ranks",
            expr("filter(ranks, rank -> rank > before AND rank <= before + size)"),
        )
    )
    return [
        _ValueRange(*row)
        for row in candidates_df.filter("size(ranks) > 0")
        .select(*_ValueRange._fields)
        .collect()
    ]
