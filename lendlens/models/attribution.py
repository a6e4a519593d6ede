"""Compute feature attributions for each applicant's score without a shuffle."""

import math
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit, transform, when

from lendlens.columns import FEATURE_VALUES
from lendlens.functions import sql
from lendlens.functions.credit import ensemble_score
from lendlens.functions.numeric import array_sum, sigmoid, total
from lendlens.models.fitted import ForestModel, LinearModel, broadcast_trees
from lendlens.models.release import Release
from lendlens.models.shapley import compute_expected_value, compute_shapley_values
from lendlens.models.trees import to_arrow_lists, to_feature_matrix, build_routing_grid
from lendlens.operators.explanations import CONTRIBUTIONS, Attributions
from lendlens.policy import PRODUCTION_MODEL

# For log-odds differences below this, use the sigmoid's derivative instead of its secant slope.
_MIN_SECANT_WIDTH = 1e-6


def _compute_contributions(
    spark: SparkSession, release: Release, model_name: str, centres: Sequence[float]
) -> tuple[Column, float]:
    model = release.models[model_name]
    preparation = release.preparation
    if isinstance(model, LinearModel):
        centres = centres or [0.0] * len(model.coefficients)
        terms = zip(
            model.coefficients, preparation.scaled_terms(), centres, strict=True
        )
        terms_sql = ", ".join(
            f"{sql.double_literal(weight)} * ({term} - {sql.double_literal(centre)})"
            for weight, term, centre in terms
        )
        base_offset = math.fsum(
            weight * centre
            for weight, centre in zip(model.coefficients, centres, strict=True)
        )
        return expr(f"array({terms_sql})"), model.intercept + base_offset

    trees = model.trees
    if isinstance(model, ForestModel):
        trees = [
            replace(tree, value=tree.value / len(trees))
            for tree in model.on_unfilled(preparation)
        ]
    trees_broadcast = broadcast_trees(spark, trees)

    @arrow_udf("array<double>")
    def tree_contributions(values: pa.Array) -> pa.Array:
        return to_arrow_lists(
            compute_shapley_values(
                trees_broadcast.value, build_routing_grid(to_feature_matrix(values))
            )
        )

    return tree_contributions(FEATURE_VALUES), compute_expected_value(trees)


def compute_attributions(
    encoded: DataFrame,
    release: Release,
    model_name: str = PRODUCTION_MODEL,
    centres: Sequence[float] = (),
) -> Attributions:
    """Compute exact Shapley values for one model, in probability space for the forest and log-odds otherwise.

    Tree models derive their baseline from their training weights. The linear model uses a
    population's `centres` as its baseline, defaulting to those its scaler was fitted with.
    """
    spark = encoded.sparkSession
    contributions, base_value = _compute_contributions(
        spark, release, model_name, centres
    )
    df = encoded.withColumns(
        {CONTRIBUTIONS: contributions, "score": release.probability(spark, model_name)}
    )
    return Attributions(df, release.preparation.features, base_value)


def compute_ensemble_attributions(
    encoded: DataFrame, release: Release, centres: Sequence[float] = ()
) -> Attributions:
    """Compute each feature's contribution to the mean probability across the release's models.

    Exact log-odds contributions are rescaled to probability space by the sigmoid's mean slope between the
    model's base value and the applicant's score. This preserves their signs and proportions, makes the base
    value and contributions sum to the ensemble probability, and requires one explanation per model.
    """
    spark, df = encoded.sparkSession, encoded
    per_model = {
        name: _compute_contributions(spark, release, name, centres)
        for name in release.models
    }
    df = df.withColumns(
        {
            f"parts_{name}": contributions
            for name, (contributions, _) in per_model.items()
        }
    )
    df = df.withColumns(
        {f"shift_{name}": array_sum(f"parts_{name}") for name in per_model}
    )
    base_probs, scores, slopes = [], [], {}
    for name, (_, base_value) in per_model.items():
        shift = col(f"shift_{name}")
        if isinstance(release.models[name], ForestModel):
            base_prob = base_value
            score = base_value + shift
            slope = lit(1.0)
        else:
            base_prob = (1 + math.tanh(base_value / 2)) / 2
            score = sigmoid(base_value + shift)
            slope = when(
                F.abs(shift) > _MIN_SECANT_WIDTH, (score - base_prob) / shift
            ).otherwise(base_prob * (1 - base_prob))
        base_probs.append(base_prob)
        scores.append(score)
        slopes[f"slope_{name}"] = slope

    def average_contributions(_: Column, index: Column) -> Column:
        return total(
            col(f"parts_{name}")[index] * col(f"slope_{name}") for name in per_model
        ) / len(per_model)

    df = df.withColumns(slopes).select(
        *encoded.columns,
        transform(FEATURE_VALUES, average_contributions).alias(CONTRIBUTIONS),
        ensemble_score(scores).alias("score"),
    )
    return Attributions(
        df, release.preparation.features, sum(base_probs) / len(base_probs)
    )
