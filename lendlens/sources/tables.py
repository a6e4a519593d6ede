"""Read a directory's input tables by name, as batch or streaming DataFrames."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lendlens.errors import InputError
from lendlens.sources import storage
from lendlens.sources.csv_files import (
    DEFAULT_CSV,
    CsvSettings,
    find_missing_columns,
    read_csv,
)
from lendlens.sources.schemas import SCHEMAS

Tables = Mapping[str, DataFrame]

_SUFFIXES = (".parquet", "", ".csv")


class TableFolder(Tables):
    """A directory of tables, each stored as `name.parquet`, a Parquet directory `name`, or `name.csv`.

    File names are matched case-insensitively, and tables are loaded lazily on access.
    """

    def __init__(
        self, spark: SparkSession, folder: str, csv: CsvSettings = DEFAULT_CSV
    ):
        self._spark = spark
        self._folder = folder
        self._csv = csv
        self._entries = {
            entry.lower(): entry for entry in storage.list_names(spark, folder)
        }

    def __getitem__(self, table: str) -> DataFrame:
        schema, path = SCHEMAS[table], self.path(table)
        if path.lower().endswith(".csv"):
            return read_csv(
                self._spark,
                path,
                schema,
                schema.names[0],
                self._csv.line_breaks.get(table),
                self._csv.strict,
            )
        return self._spark.read.schema(schema).parquet(path)

    def __contains__(self, table: object) -> bool:
        return any(f"{table}{suffix}" in self._entries for suffix in _SUFFIXES)

    def __iter__(self) -> Iterator[str]:
        return (table for table in SCHEMAS if table in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, table: str) -> str:
        """Return the table's path, or raise `InputError` if it is missing."""
        for suffix in _SUFFIXES:
            if table + suffix in self._entries:
                return storage.join(self._folder, self._entries[table + suffix])
        raise InputError(f"The table {table} is missing from {self._folder}.")

    def absent_columns(self, tables: Iterable[str]) -> dict[str, list[str]]:
        """Return the schema columns missing from each given CSV table, omitting complete and non-CSV tables."""
        csv_paths = {
            table: path
            for table in tables
            if (path := self.path(table)).lower().endswith(".csv")
        }
        missing = {
            table: find_missing_columns(self._spark, path, SCHEMAS[table])
            for table, path in csv_paths.items()
        }
        return {table: columns for table, columns in missing.items() if columns}

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        reader = self._spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob can also match a single file.
        parent_dir, _, basename = self.path(table).rpartition("/")
        return reader.parquet(
            storage.join(storage.as_pattern(parent_dir), "{" + basename + "}")
        )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can scan it without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few file splits by `keys` before expensive per-row work; leave large scans unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )
