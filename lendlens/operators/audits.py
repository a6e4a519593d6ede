"""Data quality checks for the raw tables and for missing-value handling in the gold layer."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnull,
    lit,
    when,
)

from lendlens.columns import CUSTOMER_ID, BUREAU_LOAN_ID, SPLIT, SPLITS
from lendlens.functions import sql
from lendlens.functions.numeric import coalesce_zero
from lendlens.operators.applications import applicants
from lendlens.operators.gold import (
    FALSE_ZERO_FEATURES,
    FALSE_ZERO_AGGS,
    compute_nullable_features,
)
from lendlens.operators.reshape import explode_values, name_at_position, union_by_name
from lendlens.sources.schemas import HISTORY_TABLES, RAW_TABLES, get_join_key
from lendlens.sources.tables import Tables, create_local_df

_NUMERIC_TYPES = ("int", "bigint", "double")
ZERO_CAUSES = ("no_history", "no_usable_row", "true_zero", "non_zero")


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's row count, null count, finite numeric min/max and total string length in one scan."""

    def build_totals_expr(name: str, dtype: str) -> str:
        column = sql.name(name)
        finite_expr = sql.finite(f"double({column})")
        min_expr, max_expr = (
            f"{func}({finite_expr})" if dtype in _NUMERIC_TYPES else "double(NULL)"
            for func in ("min", "max")
        )
        length_expr = (
            f"coalesce(sum(length({column})), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        return (
            f"struct({sql.text(name)} AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count, "
            f"{min_expr} AS min_value, {max_expr} AS max_value, {length_expr} AS text_length)"
        )

    summary_df = df.selectExpr(
        f"{sql.array_expr(build_totals_expr(*column) for column in df.dtypes)} AS totals"
    )
    return summary_df.select(
        lit(table_name).alias("table_name"), inline_outer("totals")
    )


def audit_keys(df: DataFrame, join_key: str, parent_df: DataFrame | None) -> DataFrame:
    """Return a one-row summary of total rows, duplicates, distinct keys, maximum rows per key and orphan rows.

    Rows are aggregated by key before joining to the parent table, so hot keys don't skew the join.
    """
    distinct_df = df.groupBy(df.columns).agg(count("*").alias("copies"))
    key_counts = distinct_df.groupBy(join_key).agg(
        F.sum("copies").alias("rows"), count("*").alias("distinct_rows")
    )
    if parent_df is None:
        key_counts = key_counts.withColumn("has_parent", lit(True))
    else:
        key_counts = key_counts.join(
            parent_df.select(join_key).distinct().withColumn("has_parent", lit(True)),
            join_key,
            "left",
        )
    return key_counts.agg(
        coalesce_zero(F.sum("rows")).alias("row_count"),
        coalesce_zero(F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        count("*").alias("key_count"),
        coalesce_zero(F.max("rows")).alias("max_rows_per_key"),
        coalesce_zero(F.sum(when(isnull("has_parent"), col("rows")))).alias(
            "orphan_rows"
        ),
    )


def audit_raw_keys(tables: Tables) -> DataFrame:
    """Run `audit_keys` on each of the eight raw tables."""
    parents_by_key = {CUSTOMER_ID: applicants(tables), BUREAU_LOAN_ID: tables["bureau"]}

    def audit_table(table_name: str) -> DataFrame:
        join_key = get_join_key(table_name)
        report_df = audit_keys(
            tables[table_name],
            join_key,
            parents_by_key[join_key] if table_name in HISTORY_TABLES else None,
        )
        return report_df.select(lit(table_name).alias("table_name"), "*")

    return union_by_name(map(audit_table, RAW_TABLES))


def audit_false_zeros(tables: Tables) -> DataFrame:
    """Count the applicants in each `ZERO_CAUSES` category, per split and feature corrected for false zeros."""
    no_history, no_usable_row, true_zero, non_zero = ZERO_CAUSES
    causes_expr = sql.array_expr(
        f"CASE WHEN {table_name}_rows IS NULL THEN '{no_history}' WHEN {name} IS NULL THEN '{no_usable_row}' "
        f"WHEN {name} = 0 THEN '{true_zero}' ELSE '{non_zero}' END"
        for table_name, aggs in FALSE_ZERO_AGGS.items()
        for name in aggs
    )
    features_df = compute_nullable_features(tables)
    causes_df = explode_values(features_df, expr(causes_expr), SPLIT)
    all_keys_df = create_local_df(
        features_df.sparkSession,
        product(SPLITS, FALSE_ZERO_FEATURES),
        f"{SPLIT} string, feature string",
    )
    return (
        causes_df.select(
            SPLIT, name_at_position(FALSE_ZERO_FEATURES).alias("feature"), "value"
        )
        .unionByName(all_keys_df, allowMissingColumns=True)
        .groupBy(SPLIT, "feature")
        .agg(*(count_if(col("value") == name).alias(name) for name in ZERO_CAUSES))
    )
