"""Read and write CSV files with a header, using a dialect that round-trips values unchanged."""

import logging
from collections.abc import Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lendlens.errors import InputError
from lendlens.functions import sql
from lendlens.sources import storage

log = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class CsvSettings(NamedTuple):
    """Options for reading the CSV tables in a directory.

    `line_breaks` maps a table name to whether it has multiline values; unlisted tables are scanned to detect them.
    If `strict`, a declared column missing from a file raises an error instead of being read as null.
    """

    line_breaks: Mapping[str, bool] = MappingProxyType({})
    strict: bool = False


DEFAULT_CSV = CsvSettings()


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header, overwriting any existing output."""
    df.write.mode("overwrite").options(
        **_DIALECT, lineSep="\n", timestampFormat=_TIMESTAMP_FORMAT
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    multiline: bool | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into the declared schema.

    Columns are matched by name, ignoring order and case, and extra columns are dropped. Missing columns are read as
    null with a warning, or raise if `strict`. The header must contain `key`, and a type mismatch fails the job.

    Large files are split across tasks unless they contain multiline values, which require one task per file.
    If `multiline` is None, it is detected with a parallel scan of the lines.
    """
    if not storage.exists(spark, path):
        raise InputError(f"There is no CSV file at {path}.")
    header, line_sep = _read_header(spark, path)
    if key not in header:
        raise InputError(f"The header of {path} lacks the key column {key}.")
    if missing_columns := ", ".join(
        name for name in schema.names if name not in header
    ):
        if strict:
            raise InputError(
                f"The header of {path} lacks the columns {missing_columns}."
            )
        log.warning(
            "The header of %s lacks the columns %s, which are read as null.",
            path,
            missing_columns,
        )

    parse_types = {field.name: _get_parse_type(field.dataType) for field in schema}
    file_schema = StructType(
        [StructField(name, parse_types.get(name, StringType())) for name in header]
    )
    options = {**_DIALECT, "mode": "FAILFAST", "enforceSchema": False}
    if _has_open_quote(spark, path) if multiline is None else multiline:
        options["multiLine"] = True
        if line_sep == "\n":
            # With line separator auto-detection, the parser would rewrite carriage returns inside values.
            options["lineSep"] = line_sep
    df = spark.read.schema(file_schema).options(**options).csv(path)
    return df.selectExpr(
        [
            f"{_cast_to_declared_type(field, header)} AS {sql.name(field.name)}"
            for field in schema
        ]
    )


def find_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return the schema columns that are missing from the header."""
    header, _ = _read_header(spark, path)
    return [name for name in schema.names if name not in header]


def _has_open_quote(spark: SparkSession, path: str) -> bool:
    """Check if any line ends inside quotes. Escaped quotes are doubled, so such a line has an odd quote count."""
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    first_row = spark.read.option("lineSep", "\n").text(path).first()
    line = first_row.value if first_row else ""
    column_names = [
        name.strip('"').lower()
        for name in line.lstrip("\ufeff").rstrip("\r").split(",")
    ]
    return column_names, "\r\n" if line.endswith("\r") else "\n"


def _get_parse_type(declared_type: DataType) -> DataType:
    """Return the type to parse as. Ints parse as doubles, since exports often write '2.0' in columns with nulls."""
    return DoubleType() if declared_type == IntegerType() else declared_type


def _cast_to_declared_type(field: StructField, header: list[str]) -> str:
    if field.name not in header:
        return f"cast(NULL AS {field.dataType.simpleString()})"
    column = sql.name(field.name)
    if field.dataType == StringType():
        return sql.non_empty(column)
    if field.dataType == IntegerType():
        error_prefix = sql.text(f"{field.name} must be a whole number, not ")
        return f"if({column} <> rint({column}), raise_error({error_prefix} || {column}), int({column}))"
    return column
