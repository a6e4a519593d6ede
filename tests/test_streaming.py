"""Streaming output does not depend on arrival order, micro-batch boundaries or restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendlens.plans.catalog import discover_queries
from tests.odd_tables import ALL_TABLES
from tests.support import assert_same_rows, run_reference_sql

STREAMED_TABLES = {
    "stream_application_scoring": "application_test",
    "stream_installment_features": "installments_payments",
    "stream_daily_decisions": "score_history",
    "stream_category_drift": "application_test",
}


def remove_last_batch_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(
        entry.name for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (last_batch_id, f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_output_matches_reference_with_out_of_order_rows_and_replayed_batch(
    spark, odd_dir, tmp_path, name, streamed
):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    (tables_dir / streamed).mkdir(parents=True)
    for static_table in set(ALL_TABLES) - {streamed}:
        shutil.copy(f"{odd_dir}/{static_table}.parquet", tables_dir)
    rows = pq.read_table(f"{odd_dir}/{streamed}.parquet")

    for batch_idx, row_indices in enumerate(
        np.array_split(np.random.default_rng(3).permutation(len(rows)), 3)
    ):
        pq.write_table(
            rows.take(row_indices), tables_dir / streamed / f"{batch_idx}.parquet"
        )
        if batch_idx == 2:
            remove_last_batch_commit(output_dir)
        result = discover_queries()[name](spark, str(tables_dir), str(output_dir))
    assert_same_rows(result, run_reference_sql(name, odd_dir))
