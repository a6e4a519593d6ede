"""Tests for Shapley values against a brute-force reference, and for the attribution views built on them."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.models.attribution import compute_ensemble_attributions
from lendlens.models.fitted import BoostedModel, ForestModel, LinearModel
from lendlens.models.preparation import Preparation
from lendlens.models.release import Release
from lendlens.models.shapley import compute_expected_value, compute_shapley_values
from lendlens.models.trees import Node, Tree, build_routing_grid
from lendlens.operators.categories import CategoryCodes
from lendlens.operators.explanations import (
    Attributions,
    get_score_extremes,
    filter_by_ids,
)
from lendlens.sources.tables import create_local_df
from tests.support import run_reference_sql

NUM_FEATURES = 4
SMALL_ROWS = st.tuples(
    *[st.sampled_from([0.0, 1.0, 2.5, 3.0, math.nan])] * NUM_FEATURES
)


def brute_force_shapley_values(value_fn, features) -> dict:
    """Compute each feature's weighted mean marginal contribution over all coalitions of the other features."""
    shapley_values = dict.fromkeys(features, 0.0)
    for feature in features:
        others = [other for other in features if other != feature]
        for coalition in (
            set(subset)
            for size in range(len(features))
            for subset in combinations(others, size)
        ):
            marginal = value_fn(coalition | {feature}) - value_fn(coalition)
            shapley_values[feature] += marginal / (
                len(features) * math.comb(len(others), len(coalition))
            )
    return shapley_values


def expected_node_value(tree: Tree, values, coalition: set, node: int = 0) -> float:
    left = tree.right[node] - 1
    right = tree.right[node]
    feature = tree.feature[node]
    if right == node:
        return tree.value[node]
    if feature in coalition:
        goes_left = (
            tree.missing_left[node]
            if math.isnan(values[feature])
            else values[feature] < tree.threshold[node]
        )
        return expected_node_value(
            tree, values, coalition, left if goes_left else right
        )
    child_values = [
        expected_node_value(tree, values, coalition, child) for child in (left, right)
    ]
    return np.average(child_values, weights=tree.cover[[left, right]])


@st.composite
def small_trees(draw) -> Tree:
    nodes, size = [], 1
    while len(nodes) < size:
        cover = draw(st.floats(0.01, 100))
        if size < 20 and draw(st.integers(0, 3)):
            size += 2
            split = (
                draw(st.integers(0, NUM_FEATURES - 1)),
                float(draw(st.integers(0, 3))),
                draw(st.booleans()),
            )
            nodes.append(Node(*split, right=size - 1, cover=cover))
        else:
            nodes.append(Node(cover=cover, value=draw(st.floats(-2, 2))))
    return Tree.of(nodes)


@settings(deadline=None, database=None, derandomize=True)
@given(small_trees(), st.lists(SMALL_ROWS, min_size=1, max_size=12))
def test_tree_shapley_values_match_brute_force(tree, rows):
    actual = compute_shapley_values([tree], build_routing_grid(np.array(rows).T))
    assert compute_expected_value([tree]) == pytest.approx(
        expected_node_value(tree, rows[0], set()), abs=1e-12
    )
    for values, contributions in zip(rows, actual.T, strict=True):
        expected = brute_force_shapley_values(
            lambda coalition, values=values: expected_node_value(
                tree, values, coalition
            ),
            range(NUM_FEATURES),
        )
        assert contributions == pytest.approx(list(expected.values()), abs=1e-10)


@pytest.fixture(scope="module")
def scores(odd_dir) -> pd.DataFrame:
    return (
        run_reference_sql("stored_model_scores", odd_dir)
        .to_pandas()
        .set_index("sk_id_curr")
        .sort_index()
    )


def assert_view_equal(
    actual: pd.DataFrame, expected: pd.DataFrame, *sort_cols: str
) -> None:
    actual, expected = (
        pdf[actual.columns].sort_values(list(sort_cols), ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )


def totals(attributions: pd.DataFrame) -> np.ndarray:
    assert attributions.base_value.nunique() == 1
    return (
        attributions.groupby("sk_id_curr").contribution.sum()
        + attributions.base_value[0]
    ).to_numpy()


def test_ensemble_attributions_average_shapley_values_in_probability_space(spark):
    def make_tree(root_feature: int, child_feature: int, *leaf_values: float) -> Tree:
        splits = [
            Node(root_feature, 1.0, right=2, cover=10.0),
            Node(child_feature, 2.0, right=4, cover=7.0),
        ]
        return Tree.of(
            splits
            + [
                Node(cover=cover, value=value)
                for cover, value in zip((3.0, 2.0, 5.0), leaf_values)
            ]
        )

    forest_tree = make_tree(0, 1, 0.2, 0.9, 0.4)
    boosted_tree = make_tree(2, 0, 1.0, -2.0, 0.5)
    linear_model = LinearModel(-0.3, (0.5, -1.0, 2.0))
    preparation = Preparation(
        "abc", CategoryCodes(), (0.0,) * 3, (0.0,) * 3, (1.0,) * 3
    )
    release = Release(
        preparation,
        {
            "lr": linear_model,
            "rf": ForestModel([forest_tree]),
            "xgb": BoostedModel([boosted_tree]),
        },
    )
    values = [0.5, 1.5, 0.2]

    def compute_contributions(value_fn, to_probability) -> np.ndarray:
        base_value = value_fn(set())
        raw_score = value_fn({0, 1, 2})
        slope = (to_probability(raw_score) - to_probability(base_value)) / (
            raw_score - base_value
        )
        return slope * np.array(
            list(brute_force_shapley_values(value_fn, range(3)).values())
        )

    def sigmoid(log_odds: float) -> float:
        return 1 / (1 + math.exp(-log_odds))

    model_contributions = [
        compute_contributions(
            lambda coalition: linear_model.intercept
            + sum(linear_model.coefficients[i] * values[i] for i in coalition),
            sigmoid,
        ),
        compute_contributions(
            lambda coalition: expected_node_value(forest_tree, values, coalition), float
        ),
        compute_contributions(
            lambda coalition: expected_node_value(boosted_tree, values, coalition),
            sigmoid,
        ),
    ]
    df = create_local_df(
        spark, [(1, values)], "sk_id_curr bigint, feature_values array<double>"
    )
    assert compute_ensemble_attributions(
        df, release
    ).rows.first().contributions == pytest.approx(np.mean(model_contributions, axis=0))


def make_attributions(spark, rows) -> Attributions:
    schema = "sk_id_curr bigint, score double, feature_values array<double>, contributions array<double>"
    return Attributions(
        create_local_df(spark, rows, schema), ["a", "b", "c", "d"], base_value=1.0
    )


def test_views_handle_few_features_no_supporting_reasons_and_tied_scores(spark):
    attributions = make_attributions(
        spark,
        [
            (applicant_id, 0.8, [None] * 4, [0.0, -0.5, 0.0, -0.5])
            for applicant_id in (7, 3)
        ],
    )
    steps = filter_by_ids(attributions.waterfall(), 7).select("feature", "end_value")
    assert steps.collect() == [("b", 0.5), ("d", 0.0), ("a", 0.0), ("c", 0.0)]
    reasons = filter_by_ids(
        attributions.reason_codes({}), attributions.rows.where("sk_id_curr = 3")
    )
    assert reasons.collect() == [(3, 0, "reject", 0.8, None, None, None)]
    assert sorted(get_score_extremes(attributions.rows).collect()) == [
        (3, "highest"),
        (3, "lowest"),
    ]


def test_contribution_ranking_handles_extreme_magnitudes(spark):
    contributions_by_id = {
        1: [7e6, 0.1, -9e8, 0.1 + 1e-12],
        2: [1e300, 0.0, -1.5e300, 2.0],
    }
    top_df = make_attributions(
        spark,
        [
            (applicant_id, 0.5, [None] * 4, contributions)
            for applicant_id, contributions in contributions_by_id.items()
        ],
    ).top()
    assert (
        "".join(
            row.feature for row in top_df.orderBy("sk_id_curr", "rank_no").collect()
        )
        == "cabd" + "cadb"
    )


def test_dependence_selects_strongest_interaction_feature(spark):
    values = np.random.default_rng(2).normal(size=(600, 3)).tolist()
    rows = [
        (applicant_id, 0.5, [a, 1.0, c, d], [a * d, 0.0, 0.0, 0.0])
        for applicant_id, (a, c, d) in enumerate(values)
    ]
    dependence_df = make_attributions(spark, rows).dependence(1)
    assert dependence_df.select("feature", "partner_feature").distinct().collect() == [
        ("a", "d")
    ]
