"""Tests for ranking and threshold metrics against brute-force and hand-computed results."""

import numpy as np
import pandas as pd
import pytest
from lendlens.operators.ranking_quality import (
    estimated_ranking_metrics,
    ranking_metrics,
    compute_roc_curve,
    compute_ks_statistic,
)
from lendlens.sources.tables import create_local_df
from tests.support import (
    collect_by_key,
    make_dataframe,
    reference_average_precision,
    pairwise_auc,
)


def make_scores_df(spark, *groups: tuple[float, int | None, int]):
    """Build a long-format scores DataFrame for one model from (score, target, applicant count) tuples."""
    rows = [
        ("m", score, target) for score, target, count in groups for _ in range(count)
    ]
    return create_local_df(spark, rows, "model string, score double, target int")


def make_edge_case_scores(num_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(11)
    target = (rng.random(num_rows) < 0.3).astype("int32")
    base_scores = 1 / (1 + np.exp(-rng.normal(target)))
    scores_by_model = {
        "plain": base_scores,
        "few_values": base_scores.round(1),
        "one_hot_score": np.where(rng.random(num_rows) < 0.4, 0.5, base_scores),
        "crowded": 0.3 + base_scores * 1e-9,
        "constant": 0.2,
    }
    return pd.DataFrame({"target": target, **scores_by_model}).melt(
        "target", var_name="model", value_name="score"
    )


@pytest.mark.parametrize(
    ("measure", "count", "auc_error", "precision_error"),
    [
        (ranking_metrics, 2000, 1e-12, 1e-12),
        (estimated_ranking_metrics, 9000, 0.0005, 0.01),
    ],
)
def test_ranking_metrics_match_brute_force_reference(
    spark, measure, count, auc_error, precision_error
):
    scores_pdf = make_edge_case_scores(count)
    metrics = collect_by_key(measure(make_dataframe(spark, scores_pdf)), "model")
    for model, model_pdf in scores_pdf.groupby("model"):
        assert metrics[model].roc_auc == pytest.approx(
            pairwise_auc(model_pdf.score, model_pdf.target), abs=auc_error
        )
        assert metrics[model].pr_auc == pytest.approx(
            reference_average_precision(model_pdf.score, model_pdf.target),
            abs=precision_error,
        )


def test_tied_scores_share_one_threshold(spark):
    scores_df = make_scores_df(
        spark, (0.1, 0, 1), (0.4, 0, 1), (0.4, 1, 1), (0.8, 1, 1), (0.9, None, 1)
    )
    assert tuple(ranking_metrics(scores_df).first()) == (
        "m",
        2,
        2,
        0.875,
        pytest.approx(5 / 6),
    )
    roc_points = sorted(
        compute_roc_curve(scores_df, ["m"])
        .select("point_no", "threshold", "tpr", "fpr")
        .collect()
    )
    assert roc_points == [
        (0, None, 0, 0),
        (1, 0.8, 0.5, 0),
        (2, 0.4, 1, 0.5),
        (3, 0.1, 1, 1),
    ]
    assert tuple(compute_ks_statistic(scores_df).first()) == ("m", 0.5, 0.8)
