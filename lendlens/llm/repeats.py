"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

The corpus is too large to index in one task, so text is sharded by content to co-locate all copies of a window
(see `anchors`). Segments with a unique anchor cannot repeat and are skipped. The rest are sharded by the anchor's
first location, which keeps a duplicated passage in one contiguous region. Each shard is indexed, its regions are
streamed through the index, and windows whose matching statistics reach the minimum length are marked.

A hot anchor, one with more than `crowd` segments, would skew its shard. Its segments are deduplicated and
reprocessed with a longer anchor, until the anchor covers the whole window. At that point each task first indexes
its own batch and emits each distinct window only once, so periodic text does not produce one row per byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    floor,
    inline,
    lit,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlens.llm import anchors
from lendlens.llm.arrays import (
    flatten_bytes,
    group_offsets,
    sizes,
    iter_weighted_slices,
    rebatch_by_group,
)
from lendlens.llm.documents import (
    KEY_TYPE,
    document_key,
    temp_column_name,
    text_bytes,
    with_marks,
)
from lendlens.llm.run_index import RunIndex
from lendlens.llm.spans import (
    merge_overlapping_spans,
    extract_span,
    merge_adjacent_spans,
    remove_spans,
)
from lendlens.llm.staging import Stage, materialise_result, staging

_SPAN_SCHEMA = f"doc {KEY_TYPE}, start int, end int"
_INDEX_BYTES = 1 << 19


def _span_columns(
    doc_keys: pa.Array, rows: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict:
    return {
        "doc": doc_keys.take(rows),
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
    }


def _find_repeated_runs(texts: pa.Array, length: int) -> np.ndarray:
    """Return the text index, start and end of each run of windows that also occur elsewhere in `texts`."""
    data, offsets = flatten_bytes(texts)
    window_starts = np.flatnonzero(
        RunIndex(data, offsets).matching_statistics() >= length
    )
    window_rows = np.repeat(np.arange(len(texts)), np.diff(offsets))[window_starts]
    run_offsets = group_offsets(
        window_starts - np.arange(len(window_starts)), window_rows
    )
    rows = window_rows[run_offsets[:-1]]
    return np.stack(
        [
            rows,
            window_starts[run_offsets[:-1]] - offsets[rows],
            window_starts[run_offsets[1:] - 1] + length - offsets[rows],
        ]
    )


def _pieces(
    doc_keys: pa.Array, texts: pa.Array, length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of anchored segments. A null anchor marks a segment already known to be a duplicate."""
    if not (
        segment_arrays := list(
            anchors.iter_anchored_segments(*flatten_bytes(texts), length, gram)
        )
    ):
        return
    rows, start, end, anchor, occurrences = np.concatenate(segment_arrays, axis=1)
    segments = pa.record_batch(
        _span_columns(doc_keys, rows, start, end)
        | {"anchor": anchor, "recurs": occurrences > 1}
    )
    if gram < length:
        yield segments
        return
    yield segments.take(np.unique(anchor, return_index=True)[1])
    local_repeats = _span_columns(doc_keys, *_find_repeated_runs(texts, length))
    nulls = pa.nulls(len(local_repeats["doc"]))
    yield pa.record_batch(
        local_repeats | {"anchor": nulls, "recurs": nulls}, segments.schema
    )


def _segment_partition(
    length: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_weighted_slices(sizes(batch["text"]), _INDEX_BYTES):
            yield from _pieces(
                batch["doc"][batch_slice], batch["text"][batch_slice], length, gram
            )


def _find_long_matches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(
        batches, "shard", _INDEX_BYTES, lambda records: sizes(records["text"])
    ):
        rows, start, end = _find_repeated_runs(batch["text"], length)
        region_starts = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            _span_columns(
                batch["doc"], rows, start + region_starts, end + region_starts
            )
        )


def _find_candidate_regions(
    docs: DataFrame, segments_df: DataFrame, length: int, crowd: int, stage: Stage
) -> DataFrame:
    """Return `doc`, `start`, `text` and `shard` for candidate duplicate regions. `shard` is null for hot anchors."""

    def block_index(start: Column) -> Column:
        return floor(start / anchors.BLOCK_WINDOWS)

    location_key = shiftright(xxhash64("doc"), 1) + block_index(col("start"))
    anchor_stats_df = segments_df.groupBy("anchor").agg(
        count("*").alias("pieces"),
        bool_or("recurs").alias("recurs"),
        F.min(location_key).alias("place"),
    )
    shard = when(col("pieces") <= crowd, col("place"))
    repeated_anchors_df = stage(
        anchor_stats_df.filter("pieces > 1 OR recurs").select(
            "anchor", shard.alias("shard")
        )
    )
    candidates_df = segments_df.join(repeated_anchors_df, "anchor").select(
        "doc", struct("start", "end", "shard").alias("mark")
    )

    def can_merge(left: Column, right: Column) -> Column:
        is_adjacent = (right["start"] == left["end"] - length + 1) & (
            block_index(left["start"]) == block_index(right["start"])
        )
        return is_adjacent & (left["shard"] == right["shard"])

    marked_df = with_marks(docs, candidates_df, "marks").select(
        document_key().alias("doc"), text_bytes().alias("all"), "marks"
    )
    regions = transform(
        merge_adjacent_spans(col("marks"), can_merge),
        lambda region: region.withField(
            "text", extract_span(col("all"), region["start"], region["end"])
        ),
    )
    return stage(marked_df.select("doc", inline(regions)).drop("end"))


def _find_hot_anchor_spans(
    hot_segments_df: DataFrame,
    length: int,
    gram_sizes: list[int],
    crowd: int,
    stage: Stage,
) -> DataFrame:
    """Find repeated spans in segments with hot anchors, processing each distinct segment only once."""
    keyed_df = hot_segments_df.withColumn("doc_id", xxhash64(F.length("text"), "text"))
    distinct_df = stage(keyed_df.groupBy("doc_id", "text").count())
    repeated_spans = array(struct(lit(0).alias("start"), F.length("text").alias("end")))
    if gram_sizes:
        distinct_df = _with_spans(
            distinct_df,
            _find_repeated_spans(distinct_df, length, gram_sizes, crowd, stage),
            "spans",
        )
        repeated_spans = when(col("count") > 1, repeated_spans).otherwise(col("spans"))
    else:
        distinct_df = distinct_df.filter("count > 1")
    segment_spans_df = stage(
        distinct_df.select(document_key().alias("piece"), repeated_spans.alias("spans"))
    )
    occurrences_df = keyed_df.select(
        "doc", col("start").alias("shift"), document_key().alias("piece")
    ).join(segment_spans_df, "piece")
    spans_df = occurrences_df.select("doc", "shift", inline("spans"))
    return spans_df.selectExpr("doc", "start + shift AS start", "end + shift AS end")


def _find_repeated_spans(
    docs: DataFrame, length: int, gram_sizes: list[int], crowd: int, stage: Stage
) -> DataFrame:
    """Return `doc`, `start` and `end` for each run of repeated windows. Spans may overlap."""
    keyed_df = docs.select(document_key().alias("doc"), text_bytes().alias("text"))
    segments_df = stage(
        keyed_df.mapInArrow(
            partial(_segment_partition, length, gram_sizes[0]),
            f"{_SPAN_SCHEMA}, anchor long, recurs boolean",
        )
    )
    regions_df = _find_candidate_regions(
        docs.select("doc_id", "text"),
        segments_df.filter("anchor IS NOT NULL"),
        length,
        crowd,
        stage,
    )
    sharded_df = (
        regions_df.filter("shard IS NOT NULL")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    spans_df = sharded_df.mapInArrow(partial(_find_long_matches, length), _SPAN_SCHEMA)
    spans_df = spans_df.union(
        segments_df.filter("anchor IS NULL").select(spans_df.columns)
    )
    hot_segments_df = regions_df.filter("shard IS NULL")
    return (
        spans_df
        if hot_segments_df.isEmpty()
        else spans_df.union(
            _find_hot_anchor_spans(
                hot_segments_df, length, gram_sizes[1:], crowd, stage
            )
        )
    )


def _with_spans(docs: DataFrame, spans_df: DataFrame, output_col: str) -> DataFrame:
    """Merge each document's spans into maximal runs and add them as the array column `output_col`."""
    marks_col = temp_column_name("marks")
    marked_df = with_marks(
        docs, spans_df.select("doc", struct("start", "end").alias("mark")), marks_col
    )
    return marked_df.withColumn(
        output_col, merge_overlapping_spans(col(marks_col))
    ).drop(marks_col)


def remove_repeats(
    docs: DataFrame, min_length: int = 200, crowd: int = 128
) -> DataFrame:
    """Remove repeated substrings from each document's text, preserving every row.

    A byte is removed if it is part of a substring of `min_length` UTF-8 bytes that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches never cross
    document boundaries. Adds `n_bytes`, `removed_spans` (the maximal removed runs) and `kept` (the remaining text,
    as binary because a removal may split a character). Existing columns with these names are overwritten; others
    are preserved. `crowd` is the hot anchor threshold and affects only how work is distributed, not the result.

    Null text is treated as empty, and texts are never truncated. Ids may be null or duplicated: each row is a
    separate document, so duplicate rows match each other. Empty input returns no rows.
    """
    if min_length < 1:
        raise ValueError("A repeat is at least one byte long.")
    gram_sizes = sorted(
        {max(1, min_length // 6), min_length - min_length // 8, min_length}
    )
    with staging(docs.sparkSession, "repeats") as stage:
        spans_df = materialise_result(
            _find_repeated_spans(docs, min_length, gram_sizes, crowd, stage),
            "repeated-spans",
        )
    content_col = temp_column_name("content")
    output_columns = {
        "n_bytes": F.length(content_col).cast("long"),
        "kept": remove_spans(col(content_col), col("removed_spans")),
    }
    marked_df = _with_spans(docs, spans_df, "removed_spans")
    return (
        marked_df.withColumn(content_col, text_bytes())
        .withColumns(output_columns)
        .drop(content_col)
    )
