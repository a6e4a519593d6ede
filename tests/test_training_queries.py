"""Accuracy and cross-query consistency tests for the named training queries on the sample tables.

The queries run with small models by default, and again with their full settings under the `slow` marker.
"""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from lendlens.columns import GOLD_FEATURES
from lendlens.models.training import DEFAULT_MODELS
from lendlens.plans import training
from lendlens.plans.catalog import discover_queries
from lendlens.plans.preparation import explanation_sample
from lendlens.policy import DECISION_THRESHOLD, LOSS_GIVEN_DEFAULT
from tests.planted import FAST_MODEL_SETTINGS
from tests.support import (
    run_reference_sql,
    reference_average_precision,
    pairwise_auc,
    running,
)

TRAINING_QUERY_NAMES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == training.__name__
]
SINGLE_MODEL_QUERIES = {
    "lr": "logistic_model",
    "rf": "forest_model",
    "xgb": "depthwise_boosted_model",
    "lgb": "leafwise_boosted_model",
}

SMALL_MODEL_SETTINGS = FAST_MODEL_SETTINGS | {
    "rf": replace(FAST_MODEL_SETTINGS["rf"], trees=40),
    "xgb": replace(FAST_MODEL_SETTINGS["xgb"], max_rounds=6, max_depth=2),
    "lgb": replace(FAST_MODEL_SETTINGS["lgb"], max_rounds=6, max_leaves=3),
}


@pytest.fixture(
    scope="module",
    params=[SMALL_MODEL_SETTINGS, pytest.param(DEFAULT_MODELS, marks=pytest.mark.slow)],
    ids=["small", "full"],
)
def results(request, spark, small_dir) -> dict[str, pd.DataFrame]:
    with running(
        spark, TRAINING_QUERY_NAMES, small_dir, models=request.param
    ) as futures:
        return {name: future.result().to_pandas() for name, future in futures.items()}


@pytest.fixture(scope="module")
def plain_risk(small_dir) -> pd.Series:
    """Return a model-free baseline risk score: the negated mean external score."""
    features = (
        run_reference_sql("application_features", small_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    return -features.set_index("sk_id_curr").ext_source_mean.fillna(0.5)


def held_out(results, model: str) -> pd.DataFrame:
    return results[SINGLE_MODEL_QUERIES[model]].query("subset == 'validation'")


def values_by_id(df: pd.DataFrame, column: str) -> dict:
    return dict(zip(df.sk_id_curr, df[column], strict=True))


@pytest.mark.parametrize("model", SINGLE_MODEL_QUERIES)
def test_model_meets_baseline_auc_and_metrics_match_across_runs(
    results, plain_risk, model
):
    df = held_out(results, model)
    auc = pairwise_auc(df.score, df.target)
    baseline_auc = pairwise_auc(plain_risk[df.sk_id_curr], df.target)
    assert results[SINGLE_MODEL_QUERIES[model]].score.between(0, 1).all()
    assert auc >= baseline_auc - 0.8 / math.sqrt(df.target.sum())

    reported = results["model_training_run"].set_index("model").loc[model]
    assert (reported.roc_auc, reported.pr_auc) == pytest.approx(
        (auc, reference_average_precision(df.score, df.target))
    )
    assert (
        reported.val_rows,
        reported.numeric_features,
        reported.category_features,
    ) == (len(df), 55, 17)
    assert results["raw_to_predictions_run"][f"auc_{model}"].item() == pytest.approx(
        auc
    )


def test_cross_validation_meets_baseline_auc(results, plain_risk):
    df = results["logistic_model"]
    folds = results["boosted_cross_validation"]
    assert (folds.fold_rows.sum(), folds.fold_defaults.sum()) == (
        len(df),
        df.target.sum(),
    )
    baseline_auc = pairwise_auc(plain_risk[df.sk_id_curr], df.target)
    assert folds.mean_auc[0] >= baseline_auc - 1.2 / math.sqrt(df.target.sum())


@pytest.mark.parametrize("model", ["xgb", "lgb"])
def test_learning_curve_and_feature_importance_describe_best_model(results, model):
    curve = results["boosting_learning_curve"].query("model == @model")
    validation = held_out(results, model)
    best = curve.loc[curve.validation_auc.idxmax()]
    assert list(curve.query("is_best").round_no) == [best.round_no]
    assert list(curve.round_no) == list(
        range(1, min(best.max_rounds, best.round_no + 50) + 1)
    )
    assert best.validation_auc == pytest.approx(
        pairwise_auc(validation.score, validation.target)
    )

    importance = results["boosted_feature_importance"].query("model == @model")
    assert list(
        importance.sort_values(
            ["importance", "feature"], ascending=[False, True]
        ).rank_no
    ) == [*range(1, 26)]


def test_logistic_coefficients_are_optimal_on_standardized_features(results, small_dir):
    target_by_id = values_by_id(results["logistic_model"], "target")
    values = (
        run_reference_sql("standardized_values", small_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    features = values.pivot(index="sk_id_curr", columns="feature", values="value").loc[
        list(target_by_id), list(GOLD_FEATURES)
    ]
    coefficients = results["logistic_coefficients"].set_index("feature")
    labels = np.array(list(target_by_id.values()))

    probability = 1 / (
        1
        + np.exp(-coefficients.intercept.iloc[0] - features @ coefficients.coefficient)
    )
    weighted_residuals = (
        0.1 * len(labels) / (2 * np.bincount(labels)[labels]) * (probability - labels)
    )
    assert (
        max(
            abs(weighted_residuals.sum()),
            (weighted_residuals @ features + coefficients.coefficient).abs().max(),
        )
        < 1e-5
    )
    assert set(coefficients.query("in_top_20").index) == set(
        coefficients.coefficient.abs().nlargest(20).index
    )


def test_production_model_scores_match_across_runs(results):
    scores = values_by_id(results["depthwise_boosted_model"], "score")
    assert values_by_id(results["gender_blind_model"], "score_full") == scores
    assert (
        values_by_id(results["credit_decision_run"].query("split == 'train'"), "score")
        == scores
    )

    audit = results["model_explanation_run"]
    log_odds = audit.groupby("sk_id_curr").contribution.sum() + audit.base_value[0]
    assert len(audit) == 72 * len(log_odds)
    assert (1 / (1 + np.exp(-log_odds))).to_dict() == pytest.approx(
        values_by_id(held_out(results, "xgb"), "score")
    )


def test_reloaded_models_reproduce_batch_predictions(results):
    for model, df in results["model_save_and_reload"].groupby("model"):
        batch_scores = values_by_id(results["batch_predictions"], f"target_{model}")
        assert (
            values_by_id(df, "score_trained")
            == values_by_id(df, "score_reloaded")
            == pytest.approx(batch_scores)
        )


def test_model_search_covers_every_family_and_selects_one_best_model(results):
    leaderboard = results["automated_model_search"]
    assert (
        leaderboard.groupby("family").hand_set.agg(["size", "sum"]).to_numpy().tolist()
        == [[3, 1]] * 4
    )
    assert (
        leaderboard.query("is_best").tuning_auc.item() == leaderboard.tuning_auc.max()
    )


@pytest.mark.parametrize("model", SINGLE_MODEL_QUERIES)
def test_validation_report_is_consistent_with_holdout_scores(results, model):
    report = results["validation_report_run"].query("model == @model")
    assert values_by_id(report, "score") == pytest.approx(
        values_by_id(held_out(results, model), "score")
    )
    score = report.score.to_numpy()
    target = report.target.to_numpy()
    predicted_positive = score >= score[:, None]
    expected_rates = [
        predicted_positive[:, target == 1].mean(axis=1),
        predicted_positive[:, target == 0].mean(axis=1),
        predicted_positive @ target / predicted_positive.sum(axis=1),
    ]
    assert report[["tpr", "fpr", "precision_default"]].to_numpy() == pytest.approx(
        np.transpose(expected_rates)
    )
    assert list(report.outcome) == list(
        np.array([["tn", "fp"], ["fn", "tp"]])[target, (score >= 0.5).astype(int)]
    )
    metrics = report[["roc_auc", "pr_auc"]].drop_duplicates().to_numpy().ravel()
    assert metrics == pytest.approx(
        [pairwise_auc(score, target), reference_average_precision(score, target)]
    )


@pytest.mark.parametrize("model", SINGLE_MODEL_QUERIES)
def test_calibrated_probabilities_are_monotonic_and_match_default_rate(results, model):
    df = results["score_calibration"].query("model == @model").sort_values("score")
    validation = df.query("subset == 'validation'")
    assert len(df) == len(results["credit_decision_run"])
    assert df.default_probability.is_monotonic_increasing
    assert df.default_probability.between(0, 1, inclusive="neither").all()
    assert validation.default_probability.mean() == pytest.approx(
        validation.target.mean(), abs=1e-6
    )
    assert values_by_id(df.query("split == 'test'"), "score") == pytest.approx(
        values_by_id(results["batch_predictions"], f"target_{model}")
    )


def test_expected_loss_sums_approved_loans_using_calibrated_probabilities(
    results, small_dir
):
    segment_cols = ["dti_risk_bin", "credit_age_bin"]
    loans = results["score_calibration"].query("model == 'xgb' and split == 'test'")
    loans = loans.merge(
        run_reference_sql("risk_bins_and_flags", small_dir).to_pandas()[
            ["split", "sk_id_curr", *segment_cols]
        ]
    )
    loans = loans.merge(
        pd.read_parquet(
            f"{small_dir}/application_test.parquet",
            columns=["sk_id_curr", "amt_credit"],
        )
    )
    loss = (
        LOSS_GIVEN_DEFAULT
        * loans.default_probability
        * loans.amt_credit
        * (loans.score < DECISION_THRESHOLD)
    )
    actual = results["expected_loss_by_segment"].set_index(segment_cols)
    assert actual.applicants.sum() == len(loans)
    assert actual.expected_loss.to_dict() == pytest.approx(
        loans.assign(loss=loss).groupby(segment_cols).loss.sum().to_dict()
    )


def test_gender_blind_release_matches_blind_model_and_meets_baseline_auc(
    results, plain_risk
):
    df = results["gender_blind_release_run"]
    validation = df.query("subset == 'validation'")
    score_cols = [f"target_{model}" for model in SINGLE_MODEL_QUERIES]
    min_auc = pairwise_auc(
        plain_risk[validation.sk_id_curr], validation.target
    ) - 0.8 / math.sqrt(validation.target.sum())
    assert (
        min(
            pairwise_auc(validation[score_col], validation.target)
            for score_col in score_cols
        )
        >= min_auc
    )
    assert values_by_id(df.query("split == 'train'"), "target_xgb") == values_by_id(
        results["gender_blind_model"], "score_blind"
    )
    assert list(df.target_ensemble) == pytest.approx(list(df[score_cols].mean(axis=1)))
    assert list(df.decision == "reject") == list(df.target_xgb >= df.threshold)


def test_attribution_charts_match_top_features_from_explanation_run(
    spark, small_dir, results
):
    points = results["validation_attribution_charts"]
    audit = results["model_explanation_run"]
    means = (
        audit.contribution.abs()
        .groupby(audit.feature)
        .mean()
        .sort_values(ascending=False, kind="stable")[:20]
    )
    bars = (
        points[["feature_rank", "feature", "mean_abs_contribution"]]
        .drop_duplicates()
        .sort_values("feature_rank")
    )
    assert (list(bars.feature), list(bars.mean_abs_contribution)) == (
        list(means.index),
        pytest.approx(list(means)),
    )

    attributions = audit.set_index(["sk_id_curr", "feature"])
    expected = attributions.loc[
        list(zip(points.sk_id_curr, points.feature)), ["feature_value", "contribution"]
    ]
    assert points[expected.columns].to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )
    sums = points.groupby(
        ["sk_id_curr", "score", "base_value", "other_contribution"], as_index=False
    ).contribution.sum()
    assert list(sums.iloc[:, 2:].sum(axis=1)) == pytest.approx(
        list(np.log(sums.score / (1 - sums.score)))
    )

    paired = points.dropna(subset="partner_feature")
    partner_values = attributions.feature_value[
        list(zip(paired.sk_id_curr, paired.partner_feature))
    ]
    assert set(paired.feature_rank) == {1, 2, 3}
    assert list(paired.partner_value) == pytest.approx(
        list(partner_values), nan_ok=True
    )
    assert set(points.query("in_sample").sk_id_curr) == set(
        explanation_sample(spark, small_dir).toPandas().sk_id_curr
    )
