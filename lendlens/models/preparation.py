"""Preprocess gold columns into model inputs: align, encode, impute and standardise."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.columns import CUSTOMER_ID, FOLD, SPLIT, SUBSET, TARGET, FEATURE_VALUES
from lendlens.functions import sql
from lendlens.operators.categories import CategoryCodes
from lendlens.operators.quantiles import MEDIAN, Quantiles, compute_exact_quantiles
from lendlens.operators.reshape import POSITION, explode_values
from lendlens.session import run_in_parallel

_NON_FEATURE_COLUMNS = {SPLIT, CUSTOMER_ID, TARGET, SUBSET, FOLD}


class Moments(NamedTuple):
    """A feature's fraction of non-missing values, and the mean and variance of those values."""

    present_share: float
    mean: float
    variance: float

    def filled(self, fill_value: float) -> "Moments":
        """Return the moments after imputing missing values with `fill_value`."""
        missing_share = 1 - self.present_share
        delta = fill_value - self.mean
        variance = self.present_share * (self.variance + missing_share * delta * delta)
        return Moments(1.0, self.mean + missing_share * delta, variance)


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return all column names except the keys, target and split assignments."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def feature_quantiles(encoded: DataFrame) -> Mapping[int, Quantiles]:
    """Compute the exact median of each encoded feature, keyed by position."""
    return compute_exact_quantiles(
        explode_values(encoded, FEATURE_VALUES), POSITION, "value", [MEDIAN]
    )


def feature_moments(encoded: DataFrame) -> Mapping[int, Moments]:
    """Compute moments by feature position (empty for empty input). Constant features have no rounding error."""
    agg_exprs = {
        "present_share": "count(value) / count(*)",
        "mean": "if(min(value) < max(value), avg(value), coalesce(min(value), 0))",
        "variance": "if(min(value) < max(value), var_pop(value), 0)",
    }
    values_df = explode_values(encoded, FEATURE_VALUES).withColumn(
        "value", F.expr(sql.finite("value"))
    )
    rows = values_df.groupBy(POSITION).agg(*sql.columns(agg_exprs)).collect()
    return {position: Moments(*moments) for position, *moments in rows}


@dataclass(frozen=True)
class Preparation:
    """Feature preprocessing parameters. Until fitted, fill values and means are 0 and standard deviations are 1."""

    features: Sequence[str]
    codes: CategoryCodes
    fills: Sequence[float]
    means: Sequence[float]
    spreads: Sequence[float]

    @classmethod
    def learn_codes(
        cls, df: DataFrame, features: Sequence[str] | None = None
    ) -> "Preparation":
        """Set the feature order and fit category codes for the string columns."""
        features = tuple(get_feature_columns(df) if features is None else features)
        dtypes = dict(df.dtypes)
        codes = CategoryCodes.learn(
            df, [name for name in features if dtypes[name] == "string"]
        )
        zeros = (0.0,) * len(features)
        ones = (1.0,) * len(features)
        return cls(features, codes, zeros, zeros, ones)

    def with_medians(self, quantiles: Mapping[int, Quantiles]) -> "Preparation":
        """Return a copy that imputes the medians from `feature_quantiles`, or 0 for features with no values."""
        medians = (
            quantiles[position].interpolated(MEDIAN)
            for position in range(len(self.features))
        )
        return replace(self, fills=tuple(median or 0.0 for median in medians))

    def learn_figures(self, encoded: DataFrame) -> "Preparation":
        """Fit median imputation and scaling on materialised, encoded rows.

        Features are standardised by their mean and population standard deviation after imputation; constant
        features use a scale of 1. Both derive from the non-missing moments, so the two scans can run in parallel.
        """
        scans = [partial(feature_quantiles, encoded), partial(feature_moments, encoded)]
        quantiles, moments = run_in_parallel(encoded.sparkSession, scans)
        fitted = self.with_medians(quantiles)
        imputed = [
            moments.get(i, Moments(0.0, 0.0, 0.0)).filled(fill)
            for i, fill in enumerate(fitted.fills)
        ]
        means = tuple(stats.mean for stats in imputed)
        stds = tuple(math.sqrt(stats.variance) or 1.0 for stats in imputed)
        return replace(fitted, means=means, spreads=stds)

    def only(self, positions: Sequence[int]) -> "Preparation":
        """Select the features at `positions`. Each is fitted independently, so no refit is needed."""
        fields = (self.features, self.fills, self.means, self.spreads)
        features, *stats = (tuple(values[i] for i in positions) for values in fields)
        return Preparation(features, self.codes.only(features), *stats)

    def centres(self, encoded: DataFrame) -> list[float]:
        """Return each feature's mean standardised value, or 0 if the input is empty."""
        scaled_means = [0.0] * len(self.features)
        for i, moments in feature_moments(encoded).items():
            scaled_means[i] = (
                moments.filled(self.fills[i]).mean - self.means[i]
            ) / self.spreads[i]
        return scaled_means

    @property
    def categories(self) -> list[str]:
        """The names of the categorical features."""
        return [name for name in self.features if name in self.codes.sizes]

    @property
    def numerics(self) -> list[str]:
        """The names of the numeric features."""
        return [name for name in self.features if name not in self.codes.sizes]

    def encode(self, df: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns and `FEATURE_VALUES`. Features are matched by name; missing ones are null."""
        input_cols = set(df.columns)
        joined_df, code_exprs = self.codes.lookups(df)
        exprs = (
            code_exprs.get(name, sql.name(name)) if name in input_cols else "NULL"
            for name in self.features
        )
        return joined_df.select(
            *keep,
            F.expr(sql.array_expr(f"double({expr})" for expr in exprs)).alias(
                FEATURE_VALUES
            ),
        )

    def filled_terms(self) -> list[str]:
        """Return SQL expressions that impute each element of `FEATURE_VALUES`."""
        return [
            f"coalesce({FEATURE_VALUES}[{position}], {sql.double_literal(fill)})"
            for position, fill in enumerate(self.fills)
        ]

    def scaled_terms(self) -> list[str]:
        """Return SQL expressions that impute and standardise each element of `FEATURE_VALUES`."""
        terms = zip(self.filled_terms(), self.means, self.spreads, strict=True)
        return [
            f"(({expr} - {sql.double_literal(mean)}) / {sql.double_literal(std)})"
            for expr, mean, std in terms
        ]

    def filled(self) -> Column:
        """Return an array column of imputed values."""
        return F.expr(sql.array_expr(self.filled_terms()))

    def scaled(self) -> Column:
        """Return an array column of imputed and standardised values."""
        return F.expr(sql.array_expr(self.scaled_terms()))

    def as_columns(self, encoded: DataFrame, exprs: Sequence[str]) -> DataFrame:
        """Expand `FEATURE_VALUES` into one column per feature, using `filled_terms` or `scaled_terms` expressions."""
        return sql.with_formulas(
            encoded, dict(zip(self.features, exprs, strict=True))
        ).drop(FEATURE_VALUES)
