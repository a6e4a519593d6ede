"""Tests for exact and approximate order statistics and counts against in-memory reference results."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit, sequence

from lendlens.operators import quantiles
from lendlens.operators.history import estimate_pos_loan_counts
from lendlens.operators.ordering import with_bin
from lendlens.operators.quantiles import (
    MEDIAN,
    get_quantile_levels,
    compute_exact_quantiles,
)
from lendlens.sources.tables import create_local_df
from tests.support import make_dataframe

RNG = np.random.default_rng(5)
DISTRIBUTIONS = {
    "spread": RNG.normal(size=3000),
    "one_hot_value": np.where(RNG.random(3000) < 0.4, 0.25, RNG.random(3000)),
    "crowded": 0.5 + RNG.random(3000) * 1e-11,
    "neighbouring_doubles": 1 + RNG.integers(0, 3, 3000) * 2.0**-52,
    "all_magnitudes": RNG.choice([-1, 1], 3000) * 10 ** RNG.uniform(-300, 300, 3000),
    "zeros": RNG.choice([0.0, -0.0, 5e-324, -5e-324], 3000),
}


@pytest.mark.parametrize("listed_values", [4096, 4])
def test_exact_quantiles_match_numpy_reference(spark, monkeypatch, listed_values):
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", listed_values)
    levels = [Fraction(0), *get_quantile_levels(10), Fraction(1)]
    actual = compute_exact_quantiles(
        make_dataframe(spark, pd.DataFrame(DISTRIBUTIONS).melt()),
        "variable",
        "value",
        levels,
    )
    for name, values in DISTRIBUTIONS.items():
        expected_discrete = [
            np.sort(values)[max(0, 300 * decile - 1)] for decile in range(11)
        ]
        assert [actual[name].covering(level) for level in levels] == expected_discrete
        expected_interpolated = np.quantile(values, [float(level) for level in levels])
        assert [actual[name].interpolated(level) for level in levels] == pytest.approx(
            expected_interpolated, rel=1e-9
        )


def test_median_interpolates_and_ignores_null_and_non_finite_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, np.nan, np.inf]
    df = create_local_df(
        spark,
        [*(("some", value) for value in values), ("none", None)],
        "key string, value double",
    )
    actual = compute_exact_quantiles(df, "key", "value", [MEDIAN])
    assert (
        actual["some"].interpolated(MEDIAN),
        actual["none"].interpolated(MEDIAN),
    ) == (2.5, None)


def test_bin_index_counts_edges_strictly_below_value(spark):
    bin_edges = {"a": [1.0, 2.0, 2.0, 3.0, 5.0], "b": []}
    values = np.arange(0, 6, 0.5)
    df = make_dataframe(
        spark, pd.DataFrame({"a": values, "b": values, "c": values}).melt()
    )
    for key, value, bin_index in with_bin(
        df, "variable", "value", bin_edges, "bin"
    ).collect():
        assert bin_index == sum(edge < value for edge in bin_edges.get(key, ()))


def test_approximate_loan_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    loan_counts = {1: 1, 2: 40, 3: 150_000}
    balance_df = create_local_df(
        spark, loan_counts.items(), "sk_id_curr bigint, loans bigint"
    ).select("sk_id_curr", explode(sequence(lit(1), "loans")).alias("sk_id_prev"))
    estimates, estimates_with_duplicates = (
        dict(
            estimate_pos_loan_counts(df).select("sk_id_curr", "loan_estimate").collect()
        )
        for df in (balance_df, balance_df.union(balance_df).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    assert estimates == pytest.approx(loan_counts, rel=0.05)
