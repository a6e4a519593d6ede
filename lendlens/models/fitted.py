"""Trained models that score encoded rows through Spark column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from lendlens.columns import FEATURE_VALUES
from lendlens.functions import sql
from lendlens.functions.numeric import sigmoid
from lendlens.models.preparation import Preparation
from lendlens.models.trees import (
    Node,
    Tree,
    to_feature_matrix,
    build_routing_grid,
    sum_leaf_values,
)
from lendlens.session import ship_package


def broadcast_trees(spark: SparkSession, trees: Sequence[Tree]) -> Broadcast:
    """Broadcast trees to the executors. Their size is bounded by the settings, regardless of data volume."""
    ship_package(spark)
    return spark.sparkContext.broadcast(list(trees))


def _sum_of_leaves(spark: SparkSession, trees: Sequence[Tree]) -> Column:
    trees_broadcast = broadcast_trees(spark, trees)

    @arrow_udf("double")
    def sum_of_leaves(values: pa.Array) -> pa.Array:
        return pa.array(
            sum_leaf_values(
                trees_broadcast.value, build_routing_grid(to_feature_matrix(values))
            )
        )

    return sum_of_leaves(FEATURE_VALUES)


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the log-odds, with an intercept and one coefficient per standardised feature."""

    intercept: float
    coefficients: Sequence[float]

    @property
    def trees(self) -> list[Tree]:
        """The intercept as a single-leaf tree, which is how a release stores it."""
        return [Tree.of([Node(cover=1.0, value=self.intercept)])]

    def probability(self, spark: SparkSession, preparation: Preparation) -> Column:
        """Return the probability of default, or 0.5 if extreme inputs make the log-odds NaN."""
        terms = zip(self.coefficients, preparation.scaled_terms(), strict=True)
        weighted_sum = " + ".join(
            f"{sql.double_literal(weight)} * {term}" for weight, term in terms
        )
        return sigmoid(
            expr(f"nanvl({sql.double_literal(self.intercept)} + {weighted_sum}, 0D)")
        )


@dataclass(frozen=True)
class ForestModel:
    """A random forest trained on imputed features, with probabilities as leaf values."""

    trees: Sequence[Tree]

    def on_unfilled(self, preparation: Preparation) -> list[Tree]:
        """Return trees that route missing values down the same branch as each feature's imputed value."""
        fill_values = np.array(preparation.fills)
        return [
            replace(tree, missing_left=fill_values[tree.feature] < tree.threshold)
            for tree in self.trees
        ]

    def probability(self, spark: SparkSession, preparation: Preparation) -> Column:
        """Return the probability of default, averaged over all trees."""
        return _sum_of_leaves(spark, self.on_unfilled(preparation)) / len(self.trees)


@dataclass(frozen=True)
class BoostedModel:
    """Boosted trees whose leaf values sum to log-odds, plus the validation ROC-AUC after each training round."""

    trees: Sequence[Tree]
    validation_curve: Sequence[float] = ()

    def probability(self, spark: SparkSession, preparation: Preparation) -> Column:
        """Return the probability of default."""
        return sigmoid(_sum_of_leaves(spark, self.trees))


Model = LinearModel | ForestModel | BoostedModel
