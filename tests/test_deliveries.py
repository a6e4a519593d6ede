"""Tests for CSV ingestion and merges into the application table. All data is synthetic; some lines are corrupted."""

from datetime import datetime, timezone

import pytest

from lendlens.jobs.deliveries import ApplicationTable, ingest_lines
from lendlens.operators.intake import infer_types
from tests.support import collect_by_key, make_input_table


def make_delivery(spark, file_name: str, day: int, *lines: str):
    file_metadata = {
        "file_name": file_name,
        "received_at": datetime(2024, 3, day, tzinfo=timezone.utc),
    }
    rows = (
        file_metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    )
    return make_input_table(spark, "application_csv_lines", *rows)


def test_ingest_accepts_valid_lines_and_quarantines_invalid_lines_with_reason(
    spark, tmp_path
):
    status_by_line = {
        '"a,""b""",1,2.5e1': "ok",
        'a"b,2,1': "malformed",
        "a,3": "malformed",
        "a,4, 1": "bad_value",
        "a,,NaN": "bad_value",
        'a,"",1': "no_key",
    }
    lines_df = make_delivery(
        spark, "a.csv", 1, "Code_Gender,SK_ID_CURR,amt_credit", *status_by_line
    )
    accepted_df, quarantined_df = ingest_lines(lines_df, str(tmp_path))
    assert [
        (row.sk_id_curr, row.code_gender, row.amt_credit)
        for row in accepted_df.collect()
    ] == [(1, 'a,"b"', 25.0)]
    quarantine_reasons = dict(quarantined_df.select("line_text", "status").collect())
    assert quarantine_reasons == {
        text: status for text, status in status_by_line.items() if status != "ok"
    }


def test_infer_types_picks_narrowest_compatible_type(spark):
    lines_df = make_delivery(
        spark,
        "a.csv",
        1,
        "a,b,c,d,e",
        "1,1,1,1,",
        "-2,2147483648,1e3,1e999,",
        "x,too,few",
    )
    inferred_types = {
        name: row.inferred_type
        for name, row in collect_by_key(infer_types(lines_df), "column_name").items()
    }
    assert inferred_types == {
        "a": "int",
        "b": "bigint",
        "c": "double",
        "d": "string",
        "e": "string",
    }


@pytest.mark.parametrize("order", [("old", "new"), ("new", "old", "new")])
def test_merge_keeps_latest_record_regardless_of_file_order(spark, tmp_path, order):
    deliveries = {
        "old": make_delivery(
            spark, "z.csv", 1, "sk_id_curr,amt_credit", "2,20", "3,30", "4,40"
        ),
        "new": make_delivery(
            spark, "a.csv", 2, "sk_id_curr,amt_credit", "2,", "3,31", "3,32"
        ),
    }
    table = ApplicationTable(spark, str(tmp_path / "applications"))
    table.start(
        make_input_table(
            spark,
            "application_test",
            *({"sk_id_curr": n, "amt_credit": 1.0} for n in (1, 2))
        )
    )
    for name in order:
        accepted_df, _ = ingest_lines(deliveries[name], str(tmp_path / "intake"))
        table.merge(accepted_df)
    assert sorted(
        map(
            tuple,
            table.read()
            .select("sk_id_curr", "amt_credit", "origin", "source_line")
            .collect(),
        )
    ) == [
        (1, 1.0, "kept", None),
        (2, None, "updated", 2),
        (3, 32.0, "inserted", 4),
        (4, 40.0, "inserted", 4),
    ]
