"""Baseline model: class-balanced logistic regression with an L2 penalty.

Several features are nearly collinear, so Spark ML's L-BFGS needs about 140 scans to converge.
Newton's method needs about eight. In each scan, tasks compute the partial loss, gradient and
Hessian, Spark sums them, and the driver solves a linear system with one equation per coefficient.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlens.columns import FIT, TARGET, FEATURE_VALUES
from lendlens.errors import TrainingError
from lendlens.models.fitted import LinearModel
from lendlens.models.preparation import Preparation
from lendlens.models.training_set import TrainingSet
from lendlens.models.trees import to_feature_matrix
from lendlens.operators.sampling import ClassSizes, balanced_weights
from lendlens.session import ship_package

# Relative loss increases up to this size are treated as floating-point noise from summation order.
_LOSS_NOISE = 1e-10


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters.

    The objective is half the squared L2 norm of the coefficients plus `loss_weight` times the total
    log loss. Training stops when a step changes no coefficient by more than `tolerance`, leaving an
    error of roughly `tolerance` squared.
    """

    loss_weight: float = 0.1
    max_iterations: int = 500
    tolerance: float = 1e-4


def _compute_partition_sums(
    batches: Iterator[pa.RecordBatch],
    scaling: np.ndarray,
    weights: np.ndarray,
    coefficients: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted log loss, gradient and Hessian, flattened into (cell, value) rows."""
    fill_values, means, scales = scaling[..., None]
    sums = np.zeros(1 + len(coefficients) + len(coefficients) ** 2)
    for batch in batches:
        target = batch[TARGET].to_numpy()
        values = to_feature_matrix(batch[FEATURE_VALUES])
        inputs = np.vstack(
            [
                np.ones(len(target)),
                (np.where(np.isfinite(values), values, fill_values) - means) / scales,
            ]
        )
        log_odds = coefficients @ inputs
        weight = weights.take(target)
        probability = (1 + np.tanh(log_odds / 2)) / 2
        loss = weight @ np.logaddexp(0, np.where(target, -log_odds, log_odds))
        gradient = inputs @ (weight * (probability - target))
        inputs *= np.sqrt(weight * probability * (1 - probability))
        sums += np.hstack([loss, gradient, (inputs @ inputs.T).ravel()])
    yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})


def fit_logistic(
    encoded_df: DataFrame,
    class_sizes: ClassSizes,
    preparation: Preparation,
    settings: LogisticSettings,
) -> LinearModel:
    """Fit a logistic regression to materialised, labelled, encoded rows with the given class sizes."""
    if not all(class_sizes.values()):
        raise TrainingError(
            f"Both classes must occur among the labelled rows; found {dict(class_sizes)}."
        )
    ship_package(encoded_df.sparkSession)
    train_df = encoded_df.select(TARGET, FEATURE_VALUES)
    scaling = np.array([preparation.fills, preparation.means, preparation.spreads])
    weights = settings.loss_weight * np.array(balanced_weights(class_sizes))
    # The intercept comes first and is not penalised.
    l2_mask = np.array([0.0] + [1.0] * len(preparation.features))

    def evaluate_objective(
        coefficients: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        compute_sums = partial(
            _compute_partition_sums,
            scaling=scaling,
            weights=weights,
            coefficients=coefficients,
        )
        sums_df = (
            train_df.mapInArrow(compute_sums, "cell bigint, value double")
            .groupBy("cell")
            .sum("value")
        )
        (loss,), gradient, hessian = np.split(
            sums_df.toArrow().sort_by("cell")[1].to_numpy(), [1, 1 + len(l2_mask)]
        )
        return (
            loss + l2_mask @ np.square(coefficients) / 2,
            gradient + l2_mask * coefficients,
            hessian.reshape(len(l2_mask), -1) + np.diag(l2_mask),
        )

    best_params = np.zeros(len(l2_mask))
    best_loss = np.inf
    step = np.zeros(len(l2_mask))
    for _ in range(settings.max_iterations):
        loss, gradient, hessian = evaluate_objective(best_params + step)
        if loss <= best_loss * (1 + _LOSS_NOISE):
            best_params = best_params + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
        else:
            step /= 2
        if np.abs(step).max() <= settings.tolerance:
            break
    intercept, *coefficients = (best_params + step).tolist()
    return LinearModel(intercept, tuple(coefficients))


def train_logistic(training: TrainingSet, settings: LogisticSettings) -> LinearModel:
    """Train a logistic regression on the training set's fit split."""
    return fit_logistic(
        training.fit, training.sizes[FIT], training.preparation, settings
    )
