"""Tests that releases score identically after a save/load round trip and that corrupt releases raise clear errors."""

import math
from dataclasses import replace

import pytest

from lendlens.errors import ReleaseError
from lendlens.models.release import (
    load_release,
    build_release_from_tables,
    save_release,
)
from lendlens.models.training import train_release
from lendlens.operators.categories import CategoryCodes
from lendlens.sources import stages
from lendlens.sources.tables import create_local_df
from tests.planted import FAST_MODEL_SETTINGS
from tests.support import make_input_table

FEATURE_DEFAULTS = {
    "vocabulary": [],
    "fill_value": 0.0,
    "scale_mean": 0.0,
    "scale_std": 1.0,
    "coefficient": 0.0,
}
AGE_FEATURE = FEATURE_DEFAULTS | {"feature": "age", "feature_no": 1, "kind": "numeric"}
ROOT_NODE = {
    "node_id": 5,
    "feature": "age",
    "threshold": 30.0,
    "left_id": 9,
    "right_id": 2,
}
LEFT = {"node_id": 9, "leaf_value": 0.25}
RIGHT = {"node_id": 2, "leaf_value": 0.75}


def make_release(spark, model: str, nodes: list[dict], feature: dict = AGE_FEATURE):
    nodes = make_input_table(
        spark,
        "model_nodes",
        *({"model": model, "tree_no": 0, "cover": 1.0, **node} for node in nodes),
    )
    return build_release_from_tables(
        {
            "model_features": make_input_table(spark, "model_features", feature),
            "model_nodes": nodes,
        },
        [model],
    )


def predict_scores(spark, release, column_ddl: str, *values):
    df = create_local_df(spark, enumerate(values), f"sk_id_curr bigint, {column_ddl}")
    return [row.target_ensemble for row in sorted(release.predict(df).collect())]


def test_save_load_round_trip_preserves_scores(spark, planted_gold, training, tmp_path):
    train_df, test_df = (
        spark.read.parquet(f"{planted_gold}/{split}") for split in ("train", "test")
    )
    trained_release = train_release(training, FAST_MODEL_SETTINGS)
    assert trained_release.reasons["code_gender"]
    expected = sorted(trained_release.predict(test_df).collect())
    partly_inlined_codes = CategoryCodes.learn(
        train_df, ["trade", "code_gender"], max_inline=2
    )
    for release in (
        replace(
            trained_release,
            preparation=replace(
                trained_release.preparation, codes=partly_inlined_codes
            ),
        ),
        trained_release,
    ):
        save_release(spark, release, str(tmp_path))
        assert (
            sorted(
                load_release(spark, str(tmp_path))
                .predict(test_df.select(test_df.columns[::-1]))
                .collect()
            )
            == expected
        )


def test_forest_routes_threshold_value_right_and_imputes_nulls(spark):
    release = make_release(spark, "rf", [RIGHT, LEFT, ROOT_NODE])
    assert predict_scores(spark, release, "age double", 29.9, 30.0, None) == [
        0.25,
        0.75,
        0.25,
    ]


@pytest.mark.parametrize(
    ("missing_left", "leaf"), [(True, 0.25), (False, 0.75), (None, 0.75)]
)
def test_booster_routes_nulls_left_only_when_missing_left_is_true(
    spark, missing_left, leaf
):
    release = make_release(
        spark, "xgb", [ROOT_NODE | {"missing_left": missing_left}, LEFT, RIGHT]
    )
    assert predict_scores(spark, release, "age double", None) == pytest.approx(
        [1 / (1 + math.exp(-leaf))]
    )


def test_logistic_model_returns_valid_probabilities_for_extreme_inputs(spark):
    release = make_release(spark, "lr", [LEFT], AGE_FEATURE | {"coefficient": 5.0})
    assert predict_scores(spark, release, "age double", -1.7e308, 1.7e308) == [0.0, 1.0]


def test_large_stored_vocabulary_preserves_order(spark):
    labels = [f"job {i}" for i in range(1000, 0, -1)]
    release = make_release(
        spark,
        "rf",
        [ROOT_NODE, LEFT, RIGHT],
        AGE_FEATURE | {"kind": "category", "vocabulary": labels},
    )
    assert predict_scores(
        spark, release, "age string", labels[29], labels[30], "unseen"
    ) == [0.25, 0.75, 0.75]


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        ([], "no nodes for xgb"),
        ([ROOT_NODE, LEFT], "a child is absent"),
        ([ROOT_NODE, LEFT, RIGHT, LEFT | {"node_id": 1}], "one root"),
        ([ROOT_NODE | {"right_id": 9}, LEFT], "one parent"),
        (
            [ROOT_NODE | {"threshold": None}, LEFT, RIGHT],
            "neither a whole split nor a leaf",
        ),
        (
            [ROOT_NODE, LEFT, RIGHT | {"leaf_value": None}],
            "neither a whole split nor a leaf",
        ),
        ([ROOT_NODE | {"left_id": 5}, LEFT, RIGHT], "cannot be reached"),
        ([ROOT_NODE | {"feature": "height"}, LEFT, RIGHT], "unlisted feature height"),
    ],
)
def test_malformed_tree_raises(spark, nodes, complaint):
    with pytest.raises(ReleaseError, match=complaint):
        make_release(spark, "xgb", nodes)


def test_missing_or_partially_written_release_raises(spark, tmp_path):
    with pytest.raises(ReleaseError, match="model_features is missing"):
        load_release(spark, str(tmp_path))
    save_release(spark, make_release(spark, "rf", [LEFT]), str(tmp_path))
    with pytest.raises(ReleaseError, match="unfinished"), stages.publishing(
        spark, str(tmp_path)
    ):
        load_release(spark, str(tmp_path), ["rf"])
