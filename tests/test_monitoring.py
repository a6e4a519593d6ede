"""Tests for drift metrics and the persisted monitoring table."""

import math
from datetime import date, datetime, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendlens.errors import InputError
from lendlens.jobs.monitoring import compute_input_coverage, record_score_drift
from lendlens.operators.drift import (
    compute_category_psi,
    compute_information_values,
    compute_numeric_psi,
)
from tests.support import collect_by_key, make_dataframe, make_input_table


def test_numeric_psi_detects_drift_only_in_shifted_feature(spark):
    values = np.linspace(0, 1, 500)
    columns = {
        "same": np.tile(values, 2),
        "shifted": np.append(values, values + 0.3),
        "old": np.arange(1000) < 500,
    }
    psi_by_feature = collect_by_key(
        compute_numeric_psi(
            make_dataframe(spark, columns), col("old"), ["same", "shifted"]
        ),
        "feature",
    )
    assert (psi_by_feature["same"].psi, psi_by_feature["same"].bin_count) == (0, 10)
    assert psi_by_feature["shifted"].psi > 0.25


def test_category_psi_uses_minimum_proportion_for_unseen_category(spark):
    row = compute_category_psi(
        make_dataframe(spark, {"job": ["a", "a"]}),
        make_dataframe(spark, {"job": ["a", "A"]}),
        ["job"],
    ).first()
    assert (row.label_count, row.unseen_rows) == (2, 1)
    assert row.psi == pytest.approx(
        -0.5 * math.log(0.5) + (0.5 - 1e-6) * math.log(0.5 / 1e-6)
    )


def test_information_value_detects_non_monotonic_effects(spark, planted_gold):
    gold_df = spark.read.parquet(f"{planted_gold}/train")
    report_df = compute_information_values(
        gold_df, ["burden", "constant"], ["trade", "code_gender"]
    )
    iv_by_feature = dict(report_df.select("feature", "information_value").collect())
    assert (
        min(iv_by_feature["burden"], iv_by_feature["trade"])
        > 0.05
        > iv_by_feature["code_gender"]
        >= iv_by_feature["constant"]
        == 0
    )


def test_rare_categories_do_not_inflate_information_value(spark):
    rng = np.random.default_rng(0)
    signal = rng.random(2000)
    target = (rng.random(2000) < 0.17 * signal).astype("int32")
    df = make_dataframe(
        spark,
        {
            "target": target,
            "cause": signal,
            "noise": (rng.zipf(1.2, 2000) % 60).astype(str),
        },
    )
    iv_by_feature = collect_by_key(
        compute_information_values(df, ["cause"], ["noise"]), "feature"
    )
    assert (
        iv_by_feature["noise"].information_value
        < 0.05
        < 0.3
        < iv_by_feature["cause"].information_value
    )


def test_information_value_matches_hand_computed_result(spark):
    """With 50 defaults in 200 rows, a bin needs 40 rows, so 'c' and 'd' merge. Smoothing three bins adds 1.5 per class."""
    counts = {"a": (90, 10), "b": (30, 30), "c": (20, 0), "d": (10, 10)}
    jobs, targets = zip(
        *(
            (job, target)
            for job, class_counts in counts.items()
            for target in (0, 1)
            for _ in range(class_counts[target])
        )
    )
    df = make_dataframe(spark, {"target": np.int32(targets), "job": jobs, "same": 1.0})
    proportions = [
        ((good + 0.5) / 151.5, (bad + 0.5) / 51.5)
        for good, bad in [(90, 10), (30, 30), (30, 10)]
    ]
    expected = sum((bad - good) * math.log(bad / good) for good, bad in proportions)
    assert collect_by_key(compute_information_values(df, ["same"], ["job"]), "feature")[
        "job"
    ][2:] == (3, pytest.approx(expected))


def test_single_month_rerun_uses_stored_baseline(spark, tmp_path):
    def make_score_history(*months):
        entries = (
            (datetime(2024, month, 9, tzinfo=timezone.utc), (month + n) / 50)
            for month in months
            for n in range(30)
        )
        return make_input_table(
            spark,
            "score_history",
            *(
                {"scored_at": timestamp, "score_xgb": score}
                for timestamp, score in entries
            ),
        )

    full_run_rows = sorted(
        record_score_drift(make_score_history(2, 6, 12), str(tmp_path)).collect()
    )
    assert full_run_rows[0].psi == 0 < full_run_rows[1].psi < full_run_rows[2].psi
    assert (
        sorted(record_score_drift(make_score_history(12), str(tmp_path)).collect())
        == full_run_rows
    )
    with pytest.raises(InputError, match="baseline of xgb has changed"):
        record_score_drift(make_score_history(1), str(tmp_path))
    assert (
        sorted(
            record_score_drift(make_score_history(1, 2, 6, 12), str(tmp_path)).collect()
        )[1].psi
        > 0
    )


def test_score_drift_rerun_overwrites_only_input_months(spark, tmp_path):
    def make_score_history(*months):
        timestamps = (
            datetime(2024, month, 28, 23, 59, tzinfo=timezone.utc) for month in months
        )
        return make_input_table(
            spark,
            "score_history",
            *({"scored_at": timestamp, "score_lr": 0.5} for timestamp in timestamps),
        )

    record_score_drift(make_score_history(1, 2, 3), str(tmp_path))
    stored_df = record_score_drift(make_score_history(1, 2, 2), str(tmp_path)).select(
        "score_month", "score_count"
    )
    assert sorted(stored_df.collect()) == [
        (date(2024, 1, 1), 1),
        (date(2024, 2, 1), 2),
        (date(2024, 3, 1), 1),
    ]


def test_input_coverage_distinguishes_absent_from_ignored_features(
    spark, planted_gold, training
):
    input_df = spark.read.parquet(f"{planted_gold}/test").withColumnRenamed(
        "burden", "debt"
    )
    coverage = {
        name: row[1:]
        for name, row in collect_by_key(
            compute_input_coverage(input_df, training.preparation), "feature"
        ).items()
    }
    assert (coverage["burden"], coverage["debt"]) == (
        ("absent", 300, 0),
        ("ignored", 0, 0),
    )
    assert coverage["trade"] == ("matched", 0, 30)
