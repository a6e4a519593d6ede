"""Tests for the three learners against optimality conditions, in-memory reference implementations and holdout AUC."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from lendlens.errors import TrainingError
from lendlens.models import binned_rows, forest
from lendlens.models.boosting import (
    DEPTHWISE_SETTINGS,
    LEAFWISE_SETTINGS,
    grow_trees,
    train_boosted,
)
from lendlens.models.forest import ForestSettings, train_forest
from lendlens.models.logistic import LogisticSettings, train_logistic
from lendlens.models.training import train_release, compute_validation_metrics
from lendlens.models.training_set import TrainingSet
from lendlens.models.trees import build_routing_grid, sum_leaf_values
from tests.planted import FAST_MODEL_SETTINGS, applicants, as_arrays
from tests.support import collect_by_key, make_dataframe, pairwise_auc

UNSAMPLED_SETTINGS = replace(
    DEPTHWISE_SETTINGS,
    max_rounds=4,
    max_depth=3,
    learning_rate=0.3,
    row_share=1.0,
    feature_share=1.0,
)


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def log_odds(trees, values):
    return sum_leaf_values(trees, build_routing_grid(values.T))


def exact_greedy_leaf_values(values, thresholds, gradient, hessian, depth, settings):
    """Return each row's leaf value from a tree built by evaluating every candidate split at every node."""

    def structure_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + settings.l2)

    candidate_splits = [
        np.where(np.isnan(column), missing_left, column < threshold)
        for column, column_thresholds in zip(values.T, thresholds, strict=True)
        for threshold in column_thresholds
        for missing_left in (True, False)
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if min(hessian @ left, hessian @ ~left) >= settings.min_child_weight
    ]
    left = max(
        valid_splits,
        key=lambda mask: structure_score(mask) + structure_score(~mask),
        default=None,
    )
    leaf_values = np.full(
        len(values),
        -settings.learning_rate * gradient.sum() / (hessian.sum() + settings.l2),
    )
    if (
        depth
        and left is not None
        and structure_score(left) + structure_score(~left)
        > structure_score(left | ~left) + 1e-6
    ):
        for mask in (left, ~left):
            leaf_values[mask] = exact_greedy_leaf_values(
                values[mask],
                thresholds,
                gradient[mask],
                hessian[mask],
                depth - 1,
                settings,
            )
    return leaf_values


@pytest.fixture(scope="module")
def release(training):
    return train_release(training, FAST_MODEL_SETTINGS)


def test_models_reach_minimum_holdout_auc_and_trees_outperform_logistic(
    training, release
):
    scores_pdf = release.score(training.validation, "target").toPandas()
    metrics = collect_by_key(compute_validation_metrics(training, release), "model")
    for name, row in metrics.items():
        assert scores_pdf[f"target_{name}"].between(0, 1).all()
        assert row.roc_auc == pytest.approx(
            pairwise_auc(scores_pdf[f"target_{name}"], scores_pdf.target)
        )
    assert metrics["lr"].roc_auc > 0.62
    assert min(metrics[name].roc_auc for name in ("rf", "xgb", "lgb")) > max(
        0.74, metrics["lr"].roc_auc
    )


@pytest.mark.parametrize("loss_weight", [0.1, 100.0])
def test_logistic_regression_converges_to_zero_gradient(training, loss_weight):
    model = train_logistic(training, LogisticSettings(loss_weight))
    preparation = training.preparation
    values, target = as_arrays(training.fit)
    standardized = (
        np.where(np.isnan(values), preparation.fills, values) - preparation.means
    ) / preparation.spreads
    weight = len(target) / (2 * np.bincount(target)[target])
    weighted_residuals = (
        loss_weight
        * weight
        * (sigmoid(model.intercept + standardized @ model.coefficients) - target)
    )
    assert (
        np.abs(
            [
                weighted_residuals.sum(),
                *(weighted_residuals @ standardized + model.coefficients),
            ]
        ).max()
        < 1e-4 * loss_weight
    )
    assert model.coefficients[preparation.features.index("constant")] == 0


def test_forest_trees_are_distinct_and_class_balanced(training):
    model = train_forest(training, ForestSettings(trees=7, max_depth=5))
    values, target = as_arrays(training.fit)
    predictions = np.array(
        [
            tree.predict(build_routing_grid(values.T))
            for tree in model.on_unfilled(training.preparation)
        ]
    )
    assert len(np.unique(predictions, axis=0)) == 7
    assert max(tree.depth for tree in model.trees) == 5
    assert (
        predictions[:, target == 0].mean() + predictions[:, target == 1].mean()
    ) / 2 == pytest.approx(0.5, abs=0.02)


def test_forest_respects_min_leaf_size(training):
    grid = build_routing_grid(as_arrays(training.fit)[0].T)
    for tree in train_forest(training, ForestSettings(trees=20)).on_unfilled(
        training.preparation
    ):
        leaves, rows_per_leaf = np.unique(tree.route(grid), return_counts=True)
        assert len(leaves) == len(tree.inner) + 1
        assert rows_per_leaf.min() >= 50


def test_tree_without_subsampling_matches_greedy_reference(training):
    values, target = as_arrays(training.fit)
    values, weight = (
        np.where(np.isnan(values), training.preparation.fills, values),
        1 / np.bincount(target)[target],
    )

    def gini_impurity(mask):
        return (
            (weight * target)[mask].sum()
            * (weight * (1 - target))[mask].sum()
            / weight[mask].sum()
        )

    def predict_greedy(mask, depth):
        candidate_splits = [
            mask & (column < threshold)
            for column, thresholds in zip(values.T, training.bins(40).starts)
            for threshold in thresholds
        ]
        valid_splits = [
            left
            for left in candidate_splits
            if depth and min(left.sum(), (mask & ~left).sum()) >= 50
        ]
        left = min(
            valid_splits,
            key=lambda split: gini_impurity(split) + gini_impurity(mask & ~split),
            default=None,
        )
        if left is None:
            return mask * np.average(target[mask], weights=weight[mask])
        return predict_greedy(left, depth - 1) + predict_greedy(mask & ~left, depth - 1)

    model = train_forest(
        training,
        ForestSettings(1, 3, features_per_split=99, row_share=1.0, max_bins=40),
    )
    assert log_odds(model.trees, values) == pytest.approx(
        predict_greedy(np.ones(len(target), bool), 3)
    )


def test_forest_is_independent_of_partitioning_parallelism_and_scan_size(
    training, monkeypatch
):
    values, _ = as_arrays(training.rows)
    expected = log_odds(train_forest(training, FAST_MODEL_SETTINGS["rf"]).trees, values)
    monkeypatch.setattr(binned_rows, "MAX_ROWS_PER_TASK", 900)
    monkeypatch.setattr(forest, "_MAX_TEAMS", 1)
    monkeypatch.setattr(forest, "CELLS_PER_SCAN", 50_000)
    repartitioned = training.redivided(training.rows.repartition(5))
    assert np.array_equal(
        log_odds(train_forest(repartitioned, FAST_MODEL_SETTINGS["rf"]).trees, values),
        expected,
    )


def test_forest_that_may_exceed_max_nodes_raises_before_training(training):
    with pytest.raises(TrainingError, match="max_nodes"):
        train_forest(training, ForestSettings(max_nodes=1000))


@pytest.mark.parametrize(("labels", "max_bins"), [(200, 255), (300, 400)])
def test_rare_high_risk_category_is_split_from_adjacent_categories(
    spark, labels, max_bins
):
    """Category 100 covers 1% of the rows; most other categories are far rarer."""
    rng = np.random.default_rng(0)
    employer = np.concatenate(
        [np.arange(labels), np.repeat([99, 100, 101], 79), np.zeros(7763 - labels, int)]
    )
    target = rng.random(8000) < np.where(employer == 100, 0.9, 0.05)
    columns = {
        "sk_id_curr": np.arange(8000),
        "target": target.astype("int32"),
        "employer": [f"{n:03d}" for n in employer],
    }
    training_set = TrainingSet.split(make_dataframe(spark, columns))
    assert training_set.bins(max_bins).widths.tolist() == [
        training_set.preparation.codes.sizes["employer"] + 1
    ]

    model_settings = {
        "rf": ForestSettings(trees=10),
        "xgb": DEPTHWISE_SETTINGS,
        "lgb": LEAFWISE_SETTINGS,
    }
    model_settings |= {
        name: replace(model_settings[name], max_rounds=10, learning_rate=0.3)
        for name in ("xgb", "lgb")
    }
    trained_release = train_release(
        training_set,
        {
            name: replace(settings, max_bins=max_bins, min_leaf_rows=20)
            for name, settings in model_settings.items()
        },
    )
    code = training_set.preparation.codes.vocabularies["employer"].index("100")
    for model in trained_release.models.values():
        assert {code - 1, code} <= {
            int(threshold)
            for tree in model.trees
            for threshold in tree.threshold[tree.inner]
        }
    scoring_df = make_dataframe(
        spark, {"sk_id_curr": [0, 1, 2], "employer": ["099", "100", "101"]}
    )
    previous_scores, high_risk_scores, next_scores = np.array(
        sorted(trained_release.predict(scoring_df).collect())
    )[:, 1:]
    assert (high_risk_scores > np.maximum(previous_scores, next_scores) + 0.2).all()


def test_l1_penalty_soft_thresholds_leaf_gradients(training):
    values, target = as_arrays(training.fit)
    weight = np.where(target, np.sum(target == 0) / target.sum(), 1)
    (tree,) = grow_trees(training, replace(UNSAMPLED_SETTINGS, max_rounds=1, l1=30.0))
    leaf_ids = tree.route(build_routing_grid(values.T))
    gradient = np.bincount(leaf_ids, weight * (0.5 - target))
    hessian = np.bincount(leaf_ids, weight / 4)
    expected = (
        -0.3 * np.sign(gradient) * np.maximum(np.abs(gradient) - 30, 0) / (hessian + 1)
    )
    assert tree.value[leaf_ids] == pytest.approx(expected[leaf_ids], abs=1e-6)
    assert (
        len(tree.inner)
        > len(next(grow_trees(training, replace(UNSAMPLED_SETTINGS, l1=1e6))).inner)
        == 0
    )


def test_masked_fold_trains_same_trees_as_rebuilt_training_set(spark, planted_gold):
    gold_df = spark.read.parquet(f"{planted_gold}/train").withColumns(
        {"fold": col("sk_id_curr") % 3, "subset": lit("fit")}
    )
    masked = TrainingSet.of(gold_df, keep=["fold"]).holding_out(1)
    values, _ = as_arrays(masked.validation)
    actual, expected = (
        log_odds(grow_trees(training_set, UNSAMPLED_SETTINGS), values)
        for training_set in (masked, masked.redivided(masked.rows))
    )
    assert len(actual) == 1000
    assert np.array_equal(actual, expected)


def test_boosting_without_overlap_matches_greedy_reference(training):
    values, target = as_arrays(training.fit)
    weight = np.where(target, np.sum(target == 0) / target.sum(), 1)
    expected = np.zeros(len(target))
    for _ in range(UNSAMPLED_SETTINGS.max_rounds):
        probability = sigmoid(expected)
        derivatives = weight * (probability - target), weight * probability * (
            1 - probability
        )
        expected += exact_greedy_leaf_values(
            values,
            training.bins(255).starts,
            *derivatives,
            UNSAMPLED_SETTINGS.max_depth,
            UNSAMPLED_SETTINGS,
        )
    assert log_odds(
        grow_trees(training, replace(UNSAMPLED_SETTINGS, overlap=1)), values
    ) == pytest.approx(expected, abs=1e-5)


def test_overlapping_boosting_matches_sequential_auc(training):
    values, target = as_arrays(training.validation)
    settings = replace(
        DEPTHWISE_SETTINGS, max_rounds=15, max_depth=3, learning_rate=0.15
    )
    overlapping_auc, sequential_auc = (
        pairwise_auc(
            log_odds(grow_trees(training, replace(settings, overlap=overlap)), values),
            target,
        )
        for overlap in (16, 1)
    )
    assert overlapping_auc == pytest.approx(sequential_auc, abs=0.01)


def test_boosted_trees_are_independent_of_partitioning_checkpoints_and_validation_targets(
    training, monkeypatch
):
    values, _ = as_arrays(training.rows)
    expected = log_odds(grow_trees(training, FAST_MODEL_SETTINGS["xgb"]), values)
    monkeypatch.setattr(binned_rows, "MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(binned_rows, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(binned_rows, "TREES_PER_REFRESH", 2)
    monkeypatch.setattr(binned_rows, "REFRESHES_PER_CHECKPOINT", 2)
    flipped_df = training.rows.withColumn(
        "target", expr("if(subset = 'fit', target, 1 - target)")
    )
    assert np.array_equal(
        log_odds(
            grow_trees(training.redivided(flipped_df), FAST_MODEL_SETTINGS["xgb"]),
            values,
        ),
        expected,
    )


def test_boosting_recovers_from_cache_eviction(spark, training, monkeypatch):
    values, _ = as_arrays(training.rows)
    expected = log_odds(grow_trees(training, FAST_MODEL_SETTINGS["xgb"]), values)
    trees = []
    monkeypatch.setattr(binned_rows, "TREES_PER_REFRESH", 2)
    monkeypatch.setattr(binned_rows, "REFRESHES_PER_CHECKPOINT", 3)
    for tree in grow_trees(training, FAST_MODEL_SETTINGS["xgb"]):
        trees.append(tree)
        if len(trees) in (3, 9):
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert np.array_equal(log_odds(trees, values), expected)


def test_leafwise_trees_respect_max_leaves_and_min_leaf_size(training):
    grid = build_routing_grid(as_arrays(training.fit)[0].T)
    for tree in grow_trees(
        training, replace(LEAFWISE_SETTINGS, max_rounds=3, max_leaves=7)
    ):
        _, rows_per_leaf = np.unique(tree.route(grid), return_counts=True)
        assert len(rows_per_leaf) == 7
        assert rows_per_leaf.min() >= LEAFWISE_SETTINGS.min_leaf_rows
        assert tree.cover[0] == pytest.approx(grid.shape[-1], rel=1e-5)


def test_early_stopping_respects_patience_and_keeps_best_iteration(training):
    model = train_boosted(
        training,
        replace(
            DEPTHWISE_SETTINGS, learning_rate=0.9, min_child_weight=1.0, patience=4
        ),
    )
    values, target = as_arrays(training.validation)
    auc_by_round = [
        pairwise_auc(log_odds(model.trees[:num_trees], values), target)
        for num_trees in range(1, len(model.trees) + 1)
    ]
    assert len(model.validation_curve) == len(model.trees) + 4
    assert model.validation_curve[: len(auc_by_round)] == pytest.approx(auc_by_round)
    assert np.argmax(model.validation_curve) == len(auc_by_round) - 1


def test_training_requires_both_classes(spark):
    with pytest.raises(TrainingError, match="Both classes"):
        TrainingSet.split(
            make_dataframe(spark, applicants(50, seed=3)).withColumn("target", lit(0))
        )
