"""Tests that keyed tables and feature stores apply each load exactly once, even after an interrupted run."""

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lendlens.errors import InputError
from lendlens.jobs.feature_store import PaymentFeatures
from lendlens.operators.history import summarize_installments
from lendlens.plans.incremental import gold_feature_refresh
from lendlens.sources import keyed_table, storage
from lendlens.sources.keyed_table import KeyedTable
from lendlens.sources.tables import TableFolder, create_local_df
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    executed_plan,
    fail_before_commit,
)


def make_key_value_df(spark, values: dict):
    return create_local_df(spark, values.items(), "key int, value int")


def test_upserts_match_dict_updates_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for load_no in range(6):
        changes = {load_no % 3: load_no, 10 + load_no: None}
        table.upsert(make_key_value_df(spark, changes), f"load-{load_no}")
        table.upsert(make_key_value_df(spark, {0: -1}), f"load-{load_no}")
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_small_load_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=8)
    initial_values = dict.fromkeys(range(40_000), 0)
    table.replace(make_key_value_df(spark, initial_values), "start")
    base_folders = set(table.live_folders())
    initial_files = set(tmp_path.rglob("*.parquet"))
    for load_no in range(1, 7):
        table.upsert(make_key_value_df(spark, {77: load_no}), f"load-{load_no}")
    table.upsert(make_key_value_df(spark, {77: -1}), "load-2")

    (bucket,) = {
        path.parent.name for path in set(tmp_path.rglob("*.parquet")) - initial_files
    }
    lookup_df = table.read_matching(make_key_value_df(spark, {77: None}))
    assert {Path(path).parent.name for path in lookup_df.inputFiles()} == {bucket}
    assert "EqualTo(key,77)" in executed_plan(lookup_df)
    assert len(base_folders) == 8 < len(table.live_folders()) <= 10
    assert base_folders < set(table.live_folders())
    assert len(list(tmp_path.glob("manifest*"))) == 2
    assert dict(table.read().collect()) == initial_values | {77: 6}

    monkeypatch.setattr(keyed_table, "MAX_PUSHED_KEYS", 1)
    assert sorted(
        table.read_matching(make_key_value_df(spark, {5: 0, 77: 0, -1: 0})).collect()
    ) == [(5, 0), (77, 6)]


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, {1: 1}), "first")
    # Write a truncated manifest to simulate a crash mid-write.
    storage.write_bytes(spark, str(tmp_path / "manifest-1.json"), b'{"version": 1, "lo')
    table.upsert(make_key_value_df(spark, {2: 2}), "second")
    assert dict(table.read().collect()) == {1: 1, 2: 2}


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, {1: 1}), "first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "manifest-1")
        table.upsert(make_key_value_df(spark, {1: 2, 9: 9}), "second")
    assert dict(table.read().collect()) == {1: 1}
    table.upsert(make_key_value_df(spark, {1: 2}), "second")
    assert dict(table.read().collect()) == {1: 2}


def test_uninitialized_table_and_unsafe_load_name_raise(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(InputError, match="Nothing has been written"):
        table.read()
    with pytest.raises(InputError, match="A load is named"):
        table.replace(make_key_value_df(spark, {}), "../elsewhere")


def test_incremental_payment_features_match_full_recompute(spark, odd_dir, tmp_path):
    payments_df = TableFolder(spark, odd_dir)["installments_payments"]
    since_june, since_october = (
        col("loaded_at") >= datetime(2024, month, 1, tzinfo=timezone.utc)
        for month in (6, 10)
    )
    feature_store = PaymentFeatures(spark, str(tmp_path))
    feature_store.start(payments_df.filter(~since_june))
    for load_id, predicate in [
        ("autumn", since_october),
        ("summer", since_june & ~since_october),
        ("autumn", since_october),
    ]:
        feature_store.merge(payments_df.filter(predicate), load_id)
    assert_same_rows(
        feature_store.read().drop("origin"), summarize_installments(payments_df)
    )


def test_rerun_recovers_refresh_interrupted_between_payments_and_gold(
    spark, tiny_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "gold/manifest-1")
        gold_feature_refresh(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        gold_feature_refresh(spark, tiny_dir, str(tmp_path)),
        run_reference_sql("gold_feature_refresh", tiny_dir),
    )
