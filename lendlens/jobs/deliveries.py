"""Validate applications delivered as CSV files and upsert them into the table of applications to score."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from lendlens.columns import CUSTOMER_ID
from lendlens.operators.intake import OK, parse_lines
from lendlens.session import run_in_parallel
from lendlens.sources import stages, storage
from lendlens.sources.keyed_table import KeyedTable
from lendlens.sources.schemas import SCHEMAS

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
APPLICATION = SCHEMAS["application_test"]
# Deduplication order: for each customer, the line that sorts highest by these columns takes precedence.
PRECEDENCE_COLUMNS = {
    "received_at": "timestamp",
    "source_file": "string",
    "source_line": "bigint",
}


def ingest_lines(lines_df: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to `accepted` as typed rows, and invalid lines to `quarantine` with their raw text."""
    parsed_df = parse_lines(lines_df, APPLICATION, CUSTOMER_ID)
    is_valid = col("status") == OK
    parsed_df = storage.checkpoint_reliably(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    write_tasks = [
        partial(
            storage.store,
            parsed_df.filter(is_valid).drop("line_text"),
            storage.join(output_dir, "accepted"),
        ),
        partial(
            storage.store,
            parsed_df.filter(~is_valid).drop(*APPLICATION.names),
            storage.join(output_dir, "quarantine"),
        ),
    ]
    with stages.publishing(lines_df.sparkSession, output_dir):
        accepted_df, rejected_df = run_in_parallel(lines_df.sparkSession, write_tasks)
    return accepted_df, rejected_df


class ApplicationTable:
    """Table of applications to score, with lineage to each row's latest source line."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = KeyedTable(spark, table_dir, [CUSTOMER_ID])

    def start(self, applications_df: DataFrame) -> None:
        """Load the initial applications, unless the table is already initialized."""
        null_lineage = {
            name: lit(None).cast(data_type)
            for name, data_type in PRECEDENCE_COLUMNS.items()
        }
        self._table.replace(
            applications_df.withColumns({"origin": lit(KEPT), **null_lineage}), "start"
        )

    def merge(self, accepted_df: DataFrame) -> None:
        """Upsert each customer's latest record accepted by `ingest_lines`, replacing the whole row.

        A record only overwrites an older one, so files may arrive late, more than once or in any batch grouping.
        """
        changes_df = accepted_df.withColumnsRenamed(
            {"file_name": "source_file", "line_no": "source_line"}
        )
        value_columns = [name for name in APPLICATION.names if name != CUSTOMER_ID]
        latest_df = changes_df.groupBy(CUSTOMER_ID).agg(
            F.max(struct(*PRECEDENCE_COLUMNS, *value_columns)).alias("line")
        )
        matched_df = self._table.read_matching(changes_df)
        existing_df = matched_df.select(
            CUSTOMER_ID, "origin", struct(*PRECEDENCE_COLUMNS).alias("stored_line")
        )
        upserts_df = (
            latest_df.select(CUSTOMER_ID, "line.*")
            .join(existing_df, CUSTOMER_ID, "left")
            .filter(
                isnull("stored_line.received_at")
                | (struct(*PRECEDENCE_COLUMNS) > col("stored_line"))
            )
        )
        origin = when(col("origin").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
        self._table.upsert(
            upserts_df.select(
                *APPLICATION.names, origin.alias("origin"), *PRECEDENCE_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        """Return the current applications with their `origin`, arrival time, source file and line number."""
        return self._table.read()

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current applications for the customers in `keys_df`."""
        return self._table.read_matching(keys_df)
