"""Splits, folds and samples have exact sizes and depend only on ids, targets and seed."""

import math
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from lendlens.operators.sampling import (
    sampling_hash,
    sample,
    stratified_folds,
    stratified_split,
)
from lendlens.plans import preparation
from lendlens.sources.tables import create_local_df
from tests.support import assert_same_rows, run_reference_sql

CLASS_SIZES = [(913, 88), (6, 6), (3, 1), (7, 0), (0, 0)]


def make_targets_df(spark, num_repayers: int, num_defaulters: int):
    targets = [0] * num_repayers + [1] * num_defaulters + [None, 2]
    return create_local_df(spark, enumerate(targets), "sk_id_curr bigint, target int")


@pytest.mark.parametrize("sizes", CLASS_SIZES)
def test_split_holds_out_20_percent_overall_and_per_class(spark, sizes):
    counts = Counter(
        (row.target, row.subset)
        for row in stratified_split(make_targets_df(spark, *sizes)).collect()
    )
    assert counts.total() == sum(sizes)
    assert counts[0, "validation"] + counts[1, "validation"] == math.ceil(
        sum(sizes) / 5
    )
    for target, size in enumerate(sizes):
        assert abs(counts[target, "validation"] - size / 5) < 1


@pytest.mark.parametrize("sizes", CLASS_SIZES)
def test_fold_sizes_differ_by_at_most_one_overall_and_per_class(spark, sizes):
    counts = np.zeros((2, 5), int)
    for row in stratified_folds(make_targets_df(spark, *sizes)).collect():
        counts[row.target, row.fold] += 1
    assert tuple(counts.sum(axis=1)) == sizes
    assert max(np.ptp(counts[0]), np.ptp(counts[1]), np.ptp(counts.sum(axis=0))) <= 1


@pytest.mark.parametrize("draw", [stratified_split, stratified_folds, sample])
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, draw):
    df = make_targets_df(spark, 1800, 200)
    baseline_rows = sorted(draw(df).collect())
    assert sorted(draw(df.repartition(5)).collect()) == baseline_rows
    assert sorted(draw(df, seed=7).collect()) != baseline_rows


def test_validation_rows_are_spread_evenly_across_id_ranges(spark):
    validation_df = stratified_split(make_targets_df(spark, 5000, 0)).filter(
        "subset = 'validation'"
    )
    bucket_counts = Counter(row.sk_id_curr // 1000 for row in validation_df.collect())
    assert all(150 < bucket_counts[bucket] < 250 for bucket in range(5))


@pytest.mark.parametrize("size", [1, 300, 9000])
def test_sample_returns_lowest_hash_rows_up_to_requested_size(spark, size):
    df = make_targets_df(spark, 4500, 500).select(
        sampling_hash("sample").alias("lot"), "sk_id_curr"
    )
    assert sorted(sample(df, size).collect()) == sorted(df.collect())[:size]


def test_explanation_sample_contains_gold_rows_of_validation_applicants(spark, odd_dir):
    validation_ids = (
        preparation.stratified_split(spark, odd_dir)
        .filter("subset = 'validation'")
        .toArrow()["sk_id_curr"]
    )
    is_sampled = (pc.field("split") == "train") & pc.field("sk_id_curr").isin(
        validation_ids
    )
    expected = (
        run_reference_sql("gold_layer", odd_dir)
        .filter(is_sampled)
        .drop_columns("split")
    )
    assert_same_rows(preparation.explanation_sample(spark, odd_dir), expected)
