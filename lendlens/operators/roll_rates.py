"""Roll rates: month-over-month status transitions of bureau loans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, greatest, isnotnull, lit

from lendlens.columns import BUREAU_LOAN_ID
from lendlens.functions.text import string_array

# Monthly statuses in ascending severity: unknown, closed, current, and five delinquency buckets.
STATUSES = ("X", "C", "0", "1", "2", "3", "4", "5")


def compute_roll_rates(bureau_balance_df: DataFrame) -> DataFrame:
    """Count status transitions between consecutive months and compute each one's rate within its `from_status`.

    Duplicate reports for a month resolve to the most severe status; unrecognized statuses count as unknown.
    Each report starts one transition and ends another. Grouping by transition pairs the months in one
    shuffle and avoids a per-loan window, which a heavily skewed loan ID would overload.
    """
    statuses = string_array(STATUSES)
    severity = greatest(array_position(statuses, col("status")) - 1, lit(0)).cast("int")
    monthly_status_df = bureau_balance_df.filter(isnotnull("months_balance")).select(
        BUREAU_LOAN_ID,
        col("months_balance").cast("bigint").alias("month"),
        severity.alias("severity"),
    )
    endpoints_expr = "stack(2, month, severity, NULL, month - 1, NULL, severity) AS (step, earlier, later)"
    transitions_df = (
        monthly_status_df.selectExpr(BUREAU_LOAN_ID, endpoints_expr)
        .groupBy(BUREAU_LOAN_ID, "step")
        .agg(
            statuses[F.max("earlier")].alias("from_status"),
            statuses[F.max("later")].alias("to_status"),
        )
        .dropna()
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("loan_months"))
    )
    from_status_total = F.sum("loan_months").over(Window.partitionBy("from_status"))
    return transitions_df.withColumn(
        "roll_rate", col("loan_months") / from_status_total
    )
