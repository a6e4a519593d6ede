"""Edge-case variants of the sample tables. All values added here are synthetic test data."""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lendlens.sources.schemas import HISTORY_TABLES, RAW_TABLES

RELEASE_TABLES = ("model_features", "model_nodes")
ALL_TABLES = (
    *RAW_TABLES,
    "score_history",
    "application_csv_lines",
    "application_dates",
    *RELEASE_TABLES,
)

EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "__missing__",
    "None",
    '"',
    '""',
    'say "no", twice',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    "\ttabbed ",
    "#hash",
    "it's `quoted`",
    "${unset}",
    "café",
    "café",
    "￿",
    "\U0001f33e",
)
_EDGE_CASE_VALUES = {
    pa.float64(): (
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -12.5,
        1.0,
        0.8,
        0.5,
        0.3,
    ),
    pa.int32(): (None, 0, 2, -1, 365243, 2**31 - 1, -(2**31)),
    pa.string(): EDGE_CASE_STRINGS,
}

# Deliberately malformed CSV files, as (file name, first line number, lines).
_DELIVERIES = (
    ("no_header.csv", 2, ["1,2.0"]),
    ("header_only.csv", 1, ["sk_id_curr,amt_credit"]),
    (
        "one_column.csv",
        1,
        [
            "SK_ID_CURR",
            "",
            '""',
            "7",
            '"8"',
            "007",
            "-0",
            "9223372036854775808",
            "+1",
            " 1",
            "1\n",
        ],
    ),
    (
        "twice.csv",
        1,
        [
            "amt_credit,sk_id_curr,AMT_CREDIT,sK_id_curr,",
            "1e3,7,x,x,",
            "1.,7,1,1,",
            "1E999,7,1,1,",
        ],
    ),
    ("no_key.csv", 1, ["days_birth,remark", "-5,x", "2147483648,x", "1.0,x", "١,x"]),
    (
        "quotes.csv",
        1,
        [
            "sk_id_curr,code_gender",
            '9,"a,""b"""',
            '9,a"b',
            '9,"a"b',
            '9, "a"',
            '9,"',
            '9,""""',
            "9,x,",
        ],
    ),
    (
        "long.csv",
        1,
        [
            "sk_id_curr,occupation_type",
            '10,"' + 'a"",' * 30_000 + '"',
            '10,"' + "a" * 100_000,
        ],
    ),
)


def _inject_edge_cases(table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    for row in rows:
        for field in table.schema:
            if field.type in _EDGE_CASE_VALUES and rng.random() < 0.08:
                row[field.name] = rng.choice(_EDGE_CASE_VALUES[field.type])
    return rows


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, injecting non-finite and extreme numbers, adversarial text, duplicates and train/test id overlap."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in ALL_TABLES
    }
    rows = {
        name: _inject_edge_cases(tables[name], rng)
        for name in (*RAW_TABLES, "score_history")
    }
    for name in HISTORY_TABLES:
        rows[name] += rng.sample(rows[name], 40)
    for test_row, train_row in zip(
        rows["application_test"][:5], rows["application_train"], strict=False
    ):
        test_row["sk_id_curr"] = train_row["sk_id_curr"]
    received_at = datetime(2024, 6, 1, tzinfo=timezone.utc)
    rows["application_csv_lines"] = tables["application_csv_lines"].to_pylist() + [
        {
            "file_name": name,
            "line_no": line_no,
            "received_at": received_at,
            "line_text": text,
        }
        for name, first_line_no, lines in _DELIVERIES
        for line_no, text in enumerate(lines, first_line_no)
    ]
    for name, table in tables.items():
        output_table = (
            pa.Table.from_pylist(rows[name], table.schema) if name in rows else table
        )
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_mostly_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the model release tables and three training applications, leaving all other tables empty."""
    for name in ALL_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        output_table = (
            table
            if name in RELEASE_TABLES
            else table.slice(0, 3 if name == "application_train" else 0)
        )
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)
