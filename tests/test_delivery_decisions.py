"""Tests that stored decisions match the delivered files regardless of arrival order or an interrupted run."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import crc32
from lendlens.jobs.delivery_decisions import update_delivery_decisions
from lendlens.plans.incremental import delivery_decision_run
from lendlens.sources.tables import TableFolder
from tests.support import assert_same_rows, fail_before_commit


@pytest.fixture(scope="module")
def decisions(spark, small_dir):
    return delivery_decision_run(spark, small_dir).toArrow()


def test_update_handles_out_of_order_duplicate_and_interrupted_deliveries(
    spark, small_dir, decisions, tmp_path, monkeypatch
):
    lines_df = TableFolder(spark, small_dir)["application_csv_lines"]
    for batch_id in (0, 1):
        lines_df.filter(crc32("file_name") % 2 == batch_id).write.parquet(
            str(tmp_path / str(batch_id) / "application_csv_lines")
        )

    def process_batch(batch_id: int):
        return update_delivery_decisions(
            spark,
            str(tmp_path / str(batch_id)),
            small_dir,
            small_dir,
            str(tmp_path / "stored"),
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "decisions/manifest-1")
        process_batch(1)
    *_, stored_df = map(process_batch, (0, 1, 0))
    assert_same_rows(stored_df.drop("reasons"), decisions)
