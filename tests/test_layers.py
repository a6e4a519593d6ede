"""Tests for CSV I/O and the persisted bronze, silver and gold layers."""

import shutil
from pathlib import Path

import pytest
from lendlens.errors import InputError
from lendlens.sources.csv_files import read_csv, write_csv
from lendlens.sources.schemas import SCHEMAS
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import session_settings, make_input_table


def count_parquet_files(folder: Path) -> int:
    return len(list(folder.glob("*.parquet")))


def read_statuses(spark, tmp_path, content: bytes):
    (tmp_path / "statuses.csv").write_bytes(content)
    return read_csv(
        spark, str(tmp_path / "statuses.csv"), SCHEMAS["bureau_balance"], "sk_id_bureau"
    )


def test_csv_round_trip_preserves_strings_and_reads_empty_as_null(spark, tmp_path):
    notes_df = make_input_table(
        spark,
        "previous_application",
        *(
            {"sk_id_curr": i, "remark": text}
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ),
    )
    write_csv(notes_df, str(tmp_path / "notes"))
    result_df = read_csv(
        spark, str(tmp_path / "notes"), notes_df.schema, "sk_id_curr"
    ).select("sk_id_curr", "remark")
    assert dict(result_df.collect()) == {
        i: text or None for i, text in enumerate(EDGE_CASE_STRINGS)
    }


def test_csv_columns_are_resolved_by_name_ignoring_order_and_case(spark, tmp_path):
    df = read_statuses(
        spark, tmp_path, b"\xef\xbb\xbfMONTHS_BALANCE,note,SK_ID_BUREAU\r\n-2.0,x,7\r\n"
    )
    assert [tuple(row) for row in df.collect()] == [(7, -2, None)]


def test_large_csv_is_split_into_partitions_unless_multiline(spark, tmp_path):
    content = (
        b"sk_id_bureau,months_balance,status\n" + b'7,-1,"say ""C"", twice"\n' * 20_000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        single_line_df = read_statuses(spark, tmp_path, content)
        assert single_line_df.rdd.getNumPartitions() > 10
        assert single_line_df.groupBy("status").count().collect() == [
            ('say "C", twice', 20_000)
        ]
        multiline_df = read_statuses(spark, tmp_path, content + b'8,-2,"two\nlines"\n')
        assert multiline_df.filter("sk_id_bureau = 8").collect() == [
            (8, -2, "two\nlines")
        ]


def test_header_missing_key_column_raises(spark, tmp_path):
    with pytest.raises(InputError, match="lacks the key column sk_id_bureau"):
        read_statuses(spark, tmp_path, b"months_balance,status\n-1,C\n")


def test_fractional_value_in_integer_column_raises(spark, tmp_path):
    with pytest.raises(Exception, match="months_balance must be a whole number"):
        read_statuses(
            spark, tmp_path, b"sk_id_bureau,months_balance\n7,-1.5\n"
        ).collect()
