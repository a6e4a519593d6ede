"""Null-safe arithmetic on columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bround, coalesce, col, exp, lit, try_divide


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. Return null if any term is null."""
    return reduce(operator.add, terms)


def array_sum(array_col: Column | str, start: float = 0.0) -> Column:
    """Sum an array of doubles from left to right, using `start` as the initial value."""
    return aggregate(array_col, lit(start), lambda acc, x: acc + x)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null instead of raising on division by zero."""
    return try_divide(numerator, denominator)


def rounded_ratio(
    numerator: Column, denominator: Column, decimals: int, scale: int = 1
) -> Column:
    """Return `scale * numerator / denominator` for two counts, rounded half to even, or 0 if `denominator` is 0.

    Decimal division preserves exact halfway values, which floating-point error could shift in either direction.
    """
    ratio = try_divide(
        (numerator * scale).cast("decimal(18, 0)"), denominator.cast("decimal(18, 0)")
    )
    return coalesce_zero(bround(ratio, decimals).cast("double"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
