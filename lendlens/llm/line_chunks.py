"""Line deduplication using content-defined chunking.

A rolling hash over the line hashes is computed at every gap between two lines and determines the chunk boundaries.
A gap whose hash is unique in the corpus is a boundary, since no duplicate chunk can span it; this separates a
repeated passage from its surrounding text. Within a passage, a chunk ends where the hash is a local minimum.
Boundaries are position-independent, so a passage is split the same way wherever it appears, into chunks of at
least two and on average three lines. Blank lines belong to the preceding line.

Chunks are grouped by hash only. Just the first occurrence of a duplicate chunk is fetched, and every other
occurrence is compared with it byte by byte before being removed.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from lendlens.llm.documents import (
    annotate,
    document_key,
    temp_column_name,
    text_bytes,
    with_marks,
)
from lendlens.llm.spans import extract_span, remove_spans
from lendlens.llm.staging import Stage, materialise_result, staging

_GAPS_SCHEMA = "gaps array<struct<value: long, spacing: long, start: int, content_end: int, end: int>>"
_LINE = re.compile(rb"[^\n]+")
_BASE, _MODULUS = 0x9E3779B97F4A7C15, 1 << 64


def _iter_gap_hashes(hashes: list[int], window: int) -> Iterator[int]:
    """Yield, for each gap, the signed polynomial hash of the `window` lines ending with the line after the gap."""
    rolling_hash = hashes[0]
    base_power = pow(_BASE, window, _MODULUS)
    for i in range(1, len(hashes)):
        rolling_hash = (
            rolling_hash * _BASE
            + hashes[i]
            - (hashes[i - window] * base_power if i >= window else 0)
        )
        rolling_hash %= _MODULUS
        yield rolling_hash - _MODULUS // 2


def gaps(text: bytes, window: int = 2) -> list[tuple[int, int, int, int, int]]:
    """Return the gaps between consecutive non-blank lines.

    Each tuple holds the gap's rolling hash, a hash of its whitespace, the start of the preceding line, the end of
    the following line, and the start of the next non-blank line after that (or the end of the text).
    """
    lines = [line for line in _LINE.finditer(text) if not line[0].isspace()]
    if len(lines) < 2:
        return []
    gap_hashes = _iter_gap_hashes(
        [xxh3_64_intdigest(line[0]) for line in lines], window
    )
    ends = [*(line.start() for line in lines[2:]), len(text)]
    return [
        (
            gap_hash,
            crc32(text[prev_line.end() : next_line.start()]),
            prev_line.start(),
            next_line.end(),
            end,
        )
        for gap_hash, (prev_line, next_line), end in zip(
            gap_hashes, pairwise(lines), ends, strict=True
        )
    ]


def _find_gaps_batch(window: int, texts: pa.Array) -> list[list]:
    return [[gaps(text, window) for text in texts.to_pylist()]]


def _find_repeated_gaps(docs: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Return the gaps whose hash occurs at more than one position, with their index (`number`) within `doc`."""
    doc_gaps = annotate(docs, partial(_find_gaps_batch, window), _GAPS_SCHEMA).select(
        document_key().alias("doc"), "gaps"
    )
    gaps_df = stage(
        doc_gaps.select("doc", posexplode("gaps").alias("number", "gap")).select(
            "doc", "number", "gap.*"
        )
    )
    position_hash = xxhash64("doc", "number")
    duplicate_flags = gaps_df.groupBy("value").agg(
        (F.min(position_hash) != F.max(position_hash)).alias("shared")
    )
    return gaps_df.join(
        stage(duplicate_flags.filter("shared").select("value")), "value", "left_semi"
    ).distinct()


def find_candidate_chunks(docs: DataFrame, window: int, stage: Stage) -> DataFrame:
    """Find candidate duplicate chunks without shuffling any text.

    Returns the columns `doc`, `digest`, `start`, `content_end`, `end` and `n_lines`.
    """
    doc_window = Window.partitionBy("doc").orderBy("number")
    is_interior = lead("number").over(doc_window) - lag("number").over(doc_window) == 2
    is_local_min = col("value") < least(
        lag("value").over(doc_window), lead("value").over(doc_window)
    )
    flagged = _find_repeated_gaps(docs, window, stage).withColumn(
        "boundary", coalesce(is_interior & is_local_min, lit(False))
    )
    chunk_gaps = flagged.filter("NOT boundary").withColumn(
        "chunk", col("number") - row_number().over(doc_window)
    )
    sorted_gaps = sort_array(collect_list(struct("number", "value", "spacing")))
    chunks = chunk_gaps.groupBy("doc", "chunk").agg(
        xxhash64(sorted_gaps["value"], sorted_gaps["spacing"]).alias("digest"),
        F.min("start").alias("start"),
        F.max("content_end").alias("content_end"),
        F.max("end").alias("end"),
        (count("*") + 1).alias("n_lines"),
    )
    return chunks.drop("chunk")


def _later_copies(docs: DataFrame, window: int) -> DataFrame:
    """Return `doc` and `mark` for each chunk whose hash matches an earlier one; `mark` includes the original bytes."""
    position = struct("doc", "start", "content_end")
    with staging(docs.sparkSession, "line-chunks") as stage:
        candidates = stage(find_candidate_chunks(docs, window, stage))
        occurrences = candidates.groupBy("digest").agg(
            F.min(position).alias("first"), F.max(position).alias("last")
        )
        repeated = stage(occurrences.filter("first != last").drop("last"))
        duplicates = materialise_result(
            candidates.join(repeated, "digest")
            .filter(position != col("first"))
            .drop("first"),
            "line-copies",
        )

        first_spans = repeated.select(
            "first.doc",
            struct("digest", "first.start", "first.content_end").alias("mark"),
        )
        source_docs = with_marks(docs, first_spans, "marks").select(
            "marks", text_bytes().alias("content")
        )
        extracted_chunks = transform(
            "marks",
            lambda mark: struct(
                mark["digest"].alias("digest"),
                extract_span(col("content"), mark["start"], mark["content_end"]).alias(
                    "original"
                ),
            ),
        )
        originals = materialise_result(
            source_docs.select(inline(extracted_chunks)).distinct(), "line-originals"
        )
    mark = struct("start", "content_end", "end", "n_lines", "original")
    return duplicates.join(originals, "digest").select("doc", mark.alias("mark"))


def remove_repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove chunks from `text` that also occur earlier in the corpus, keeping every row.

    Adds or overwrites `n_chunks_removed`, `n_lines_removed`, `n_bytes_removed` and `removed_spans` (byte offsets
    into the original text); other columns are preserved. `window` is the rolling hash's length in lines.

    The first occurrence in the document with the smallest id is kept. Null ids sort last, and ties are broken by
    a hash of the text. Rows with the same id and text count as one document and get the same result.
    Null, empty and single-line texts are unchanged, long texts are never truncated, and empty input returns
    no rows.
    """
    if window < 2:
        raise ValueError(
            "The rolling hash must cover at least the two lines around a gap."
        )
    marks_col = temp_column_name("marks")
    content_col = temp_column_name("content")
    removed_col = temp_column_name("removed")
    marked = with_marks(
        docs, _later_copies(docs.select("doc_id", "text"), window), marks_col
    )
    exact_matches = F.filter(
        marks_col,
        lambda mark: extract_span(col(content_col), mark["start"], mark["content_end"])
        == mark["original"],
    )
    verified = marked.withColumn(content_col, text_bytes()).withColumn(
        removed_col, exact_matches
    )
    spans = col(removed_col)
    zero = lit(0).cast("long")
    deduplicated_text = remove_spans(col(content_col), spans).cast("string")
    output_columns = {
        "text": when(size(spans) > 0, deduplicated_text).otherwise(col("text")),
        "n_chunks_removed": size(spans).cast("long"),
        "n_lines_removed": aggregate(
            spans, zero, lambda total, span: total + span["n_lines"]
        ),
        "n_bytes_removed": aggregate(
            spans, zero, lambda total, span: total + span["end"] - span["start"]
        ),
        "removed_spans": transform(
            spans, lambda span: span.dropFields("content_end", "n_lines", "original")
        ),
    }
    return verified.withColumns(output_columns).drop(
        marks_col, content_col, removed_col
    )


def drop_repeated_chunks(
    docs: DataFrame, window: int = 2, length_column: str | None = None
) -> DataFrame:
    """Apply `remove_repeated_chunks`, keeping only the input columns and dropping documents that lose every line.

    If `length_column` is given, it is updated with the new character count of each modified text.
    """
    row_col = temp_column_name("row")
    # Pack the input columns into a struct to avoid name collisions with the output columns.
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias(row_col)
    )
    deduplicated = remove_repeated_chunks(packed, window)
    is_unchanged = col("n_chunks_removed") == 0
    row = col(row_col).withField("text", col("text"))
    if length_column:
        row = row.withField(
            length_column,
            when(is_unchanged, row[length_column]).otherwise(length("text")),
        )
    return (
        deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias(row_col))
        .select(f"{row_col}.*")
    )
