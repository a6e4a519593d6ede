"""Parse raw CSV lines using the header of their source file.

Input rows have `file_name`, `line_no` and `line_text`. Each line is joined to its header and parsed
independently, so a file need not fit in one task and Spark can split very large files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    when,
)
from pyspark.sql.types import StringType, StructType

from lendlens.functions import sql
from lendlens.functions.csv_text import (
    ascii_lower,
    unquote_field,
    split_raw_fields,
    parse_typed_value,
)
from lendlens.functions.numeric import coalesce_zero
from lendlens.functions.text import string_array
from lendlens.sources.tables import repartition_small_scan

OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
NO_KEY = "no_key"
# Ordered narrowest to widest: a value that parses as one type also parses as all later types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    header_exprs = {
        "names": "split(line_text, ',')",
        "lower_names": f"split({ascii_lower('line_text')}, ',')",
    }
    return lines_df.filter("line_no = 1").select(
        "file_name", *sql.columns(header_exprs)
    )


def _parse_records(lines_df: DataFrame, *header_exprs: str) -> DataFrame:
    """Split data lines into `fields`, which is null for a missing header, invalid quoting or wrong field count."""
    headers_df = _parse_headers(lines_df).selectExpr(
        "file_name", "size(lower_names) AS width", *header_exprs
    )
    records_df = repartition_small_scan(
        lines_df.filter("line_no <> 1"), "file_name", "line_no"
    ).join(headers_df, "file_name", "left")
    split_df = records_df.withColumn("fields", expr(split_raw_fields("line_text")))
    return split_df.withColumn("fields", expr("if(size(fields) = width, fields, NULL)"))


def parse_lines(lines_df: DataFrame, schema: StructType, key_col: str) -> DataFrame:
    """Parse each data line into a `status` and the schema's typed columns, which are null unless it is 'ok'.

    Headers are matched by name, ignoring order and ASCII case. Unknown columns are skipped, missing
    columns are null, and duplicate names resolve to the first occurrence.
    """
    positions_expr = f"transform({sql.texts(schema.names)}, name -> int(array_position(lower_names, name)) - 1) AS places"
    field_exprs = {
        name: f"get(fields, places[{index}])" for index, name in enumerate(schema.names)
    }
    aligned_df = sql.with_formulas(
        _parse_records(lines_df, positions_expr), field_exprs
    )
    unquoted_df = sql.with_formulas(
        aligned_df, {name: unquote_field(name) for name in schema.names}
    )

    numeric_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.dataType != StringType()
    }
    non_null_count_expr = sql.total(f"int(isnotnull({name}))" for name in numeric_types)
    cast_exprs = {
        name: parse_typed_value(name, type_name)
        for name, type_name in numeric_types.items()
    }
    typed_df = sql.with_formulas(
        unquoted_df, {**cast_exprs, "numbers_given": non_null_count_expr}
    )
    status = (
        when(isnull("fields"), MALFORMED)
        .when(expr(f"{non_null_count_expr} < numbers_given"), BAD_VALUE)
        .when(isnull(key_col), NO_KEY)
        .otherwise(OK)
    )
    output_exprs = (
        f"if(status = '{OK}', {name}, NULL) AS {name}" for name in schema.names
    )
    return typed_df.withColumn("status", status).selectExpr(
        *lines_df.columns, "status", *output_exprs
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the non-null values for each column of each file."""
    fields_df = _parse_records(lines_df).select(
        "file_name", posexplode_outer("fields").alias("place", "field")
    )
    type_cases = (
        f"WHEN isnotnull({parse_typed_value('text', name)}) THEN {index}"
        for index, name in enumerate(INFERRED_TYPES)
    )
    type_stats_df = (
        fields_df.withColumn("text", expr(unquote_field("field")))
        .groupBy("file_name", "place")
        .agg(
            expr(f"max(CASE {' '.join(type_cases)} END) AS fit"),
            count("text").alias("value_count"),
        )
    )
    columns_df = _parse_headers(lines_df).select(
        "file_name", posexplode("names").alias("place", "column_name")
    )
    return columns_df.join(type_stats_df, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("field_no"),
        "column_name",
        coalesce(
            string_array(INFERRED_TYPES)[col("fit")], lit(INFERRED_TYPES[-1])
        ).alias("inferred_type"),
        coalesce_zero("value_count").alias("value_count"),
    )
