"""Deterministic sampling with a bounded sample size."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame

# Targeting twice the sample size plus this margin keeps the probability of too few rows below 1e-80.
_OVERSAMPLE_MARGIN = 500


def bottom_k_sample(
    df: DataFrame, row_count: int, sample_hash: Column, sample_size: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest `sample_hash`, a uniformly distributed 64-bit hash.

    `row_count` is the number of rows in `df` and is used to pre-filter rows far above the expected cutoff.
    Without this filter, every partition would send its own `sample_size` rows.
    """
    fraction = min(1, Fraction(2 * sample_size + _OVERSAMPLE_MARGIN, row_count or 1))
    return (
        df.filter(sample_hash <= math.floor(fraction * (2**64 - 1)) - 2**63)
        .orderBy(sample_hash)
        .limit(sample_size)
    )
