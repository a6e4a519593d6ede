"""Shared helpers for document DataFrames: text bytes, document keys and text-derived columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lendlens.llm.arrays import sizes, iter_weighted_slices
from lendlens.session import ship_package

KEY_TYPE = "struct<id: long, digest: long>"
MISSING_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def document_key() -> Column:
    """Build a composite join and sort key from the id (nulls last) and a text hash, to handle null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MISSING_ID))
    return struct(doc_id.alias("id"), xxhash64(text_bytes()).alias("digest"))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def annotate(
    df: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    batch_size: int = 1 << 20,
    source: Column | None = None,
) -> DataFrame:
    """Add or overwrite the columns in `schema` using an Arrow UDF, without a shuffle.

    `batch_fn` receives batches of whole texts totalling about `batch_size` bytes, or lists from `source` totalling
    that many elements, and returns one sequence of values per column. Workers are reused across tasks, so each task
    releases unused Arrow memory when it finishes.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in iter_weighted_slices(sizes(values), batch_size):
                columns = zip(batch_fn(values[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    batch_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = temp_column_name("result")
    annotated = df.withColumn(
        result_col, batch_udf(text_bytes() if source is None else source)
    )
    return annotated.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def with_marks(docs: DataFrame, marks: DataFrame, output_col: str) -> DataFrame:
    """Add `output_col`, an array of each document's sorted, distinct `mark` values, joined on the `doc` key."""
    join_key = temp_column_name("doc")
    marks_by_doc = marks.groupBy(col("doc").alias(join_key)).agg(
        sort_array(collect_set("mark")).alias(output_col)
    )
    # Use a shuffle hash join with the small arrays as the build side to avoid sorting the document texts.
    joined = docs.withColumn(join_key, document_key()).join(
        marks_by_doc.hint("shuffle_hash"), join_key, "left"
    )
    return joined.withColumn(output_col, coalesce(output_col, array())).drop(join_key)
