"""Cluster scalability tests: column pruning, shuffle counts, skew handling and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lendlens.errors import InputError
from lendlens.jobs.deliveries import APPLICATION
from lendlens.models.attribution import compute_attributions
from lendlens.models.release import load_release
from lendlens.operators import history
from lendlens.operators.categories import CategoryCodes, encode_labels
from lendlens.operators.gold import build_gold_from_raw
from lendlens.operators.intake import parse_lines
from lendlens.operators.ordering import with_running_totals, with_slice
from lendlens.plans.evaluation import roc_curve_points
from lendlens.sources import storage
from lendlens.sources.tables import TableFolder
from tests.support import executed_plan, session_settings

# Simulate large tables: disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}
SKEWED_KEY_EXPR = "if(id % 3 = 0, 0, id div 50)"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def numbers(spark):
    return spark.range(60_000, numPartitions=2 * spark.sparkContext.defaultParallelism)


def test_gold_scans_each_table_once_and_prunes_unused_columns(spark, tiny_dir):
    plan = executed_plan(build_gold_from_raw(TableFolder(spark, tiny_dir)))
    assert plan.count("FileScan") == 8
    assert not re.search(r"remark|loaded_at|months_balance|days_decision", plan)
    assert not re.search(r"Cartesian|NestedLoop|SinglePartition|Python", plan)
    # Applications and five aggregates are each shuffled once by customer; no shuffle between the joins.
    assert (
        len(re.findall(r"Exchange hashpartitioning\(sk_id_curr#\d+L, \d+\)", plan)) == 6
    )


def test_scoring_and_attribution_do_not_shuffle(spark, tiny_dir):
    gold_df = storage.checkpoint_reliably(
        build_gold_from_raw(TableFolder(spark, tiny_dir), ["test"])
    )
    release = load_release(spark, tiny_dir)
    attributions = compute_attributions(
        release.preparation.encode(gold_df, "sk_id_curr"), release
    )
    for df in (
        release.predict(gold_df),
        attributions.top(),
        attributions.waterfall(),
        attributions.reason_codes({}),
    ):
        plan = executed_plan(df)
        assert "Exchange" not in plan
        assert plan.count("ArrowEvalPython") == 1


def test_summarize_bureau_uses_skew_join_for_skewed_loan_id(numbers):
    loan_exprs = [
        "1D AS amt_credit_sum",
        "0D AS amt_credit_sum_debt",
        "'Active' AS credit_active",
        "-9 AS days_credit",
    ]
    bureau_df = numbers.selectExpr(
        "id AS sk_id_curr", f"{SKEWED_KEY_EXPR} AS sk_id_bureau", *loan_exprs
    )
    statuses_df = numbers.selectExpr(
        f"{SKEWED_KEY_EXPR} AS sk_id_bureau", "'1' AS status"
    )
    assert "skew=true" in executed_plan(
        history.summarize_bureau(bureau_df, statuses_df)
    )


def test_parse_lines_uses_skew_join_for_skewed_file_name(numbers):
    records_df = numbers.selectExpr(
        f"string({SKEWED_KEY_EXPR}) AS file_name",
        "id + 2 AS line_no",
        "string(id) AS line_text",
    )
    headers_df = numbers.filter("id < 1200").selectExpr(
        "string(id)", "1", "'sk_id_curr'"
    )
    assert "skew=true" in executed_plan(
        parse_lines(records_df.union(headers_df), APPLICATION, "sk_id_curr").select(
            "status"
        )
    )


def test_encode_labels_uses_skew_join_for_skewed_label(numbers):
    df = numbers.selectExpr("id", f"string({SKEWED_KEY_EXPR}) AS employer")
    assert "skew=true" in executed_plan(
        encode_labels(df, CategoryCodes.learn(df, ["employer"]), "id")
    )


def test_skewed_scores_give_balanced_slices_and_exact_running_totals(numbers):
    scores_df = numbers.selectExpr(
        "'m' AS model",
        "if(id % 3 = 0, 2 + id * 1e-15, id / 60000) AS score",
        "1 AS rows",
    )
    sliced_df = with_slice(scores_df, "model", "score")
    assert (
        sliced_df.groupBy("slice").count().agg(F.max("count")).first()[0]
        <= 2 * 60_000 / 32
    )
    totals = (
        with_running_totals(sliced_df, "model", "score", ["rows"])
        .toArrow()
        .sort_by("score")
    )
    assert totals["rows_so_far"].to_pylist() == list(range(1, 60_001))


def test_roc_curve_broadcasts_slice_totals_but_not_scores(spark, tiny_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = executed_plan(roc_curve_points(spark, tiny_dir))
    assert re.findall(r"Build(?:Left|Right)", plan) == ["BuildRight"]


def test_temp_path_is_under_session_checkpoint_dir(spark):
    assert storage.make_temp_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_is_deleted_when_job_fails(spark):
    with pytest.raises(InterruptedError), storage.scratch_folder(
        spark, "trial"
    ) as scratch_dir:
        storage.store(spark.range(3), storage.join(scratch_dir, "rows"))
        raise InterruptedError
    assert not storage.exists(spark, scratch_dir)
    assert storage.exists(spark, spark.conf.get("spark.checkpoint.dir"))


def test_temp_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        storage.make_temp_path(cluster_session, "trial")
