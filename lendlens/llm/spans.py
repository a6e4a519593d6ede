"""Column expressions for sorted arrays of byte spans, each with a zero-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)


def extract_span(content: Column, start: Column, end: Column) -> Column:
    """Return the bytes of `content` in the range [start, end)."""
    return substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def merge_adjacent_spans(
    spans: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge each run of adjacent spans that satisfy `should_merge`, keeping the first span's other fields."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~coalesce(should_merge(left, right), lit(False))

    first_spans = F.filter(spans, lambda span, i: is_boundary(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: is_boundary(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping, touching and nested spans into maximal disjoint spans.

    Pairing the sorted starts with the sorted ends removes nesting while covering the same bytes.
    """

    def make_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def overlaps_or_touches(left: Column, right: Column) -> Column:
        return right["start"] <= left["end"]

    paired = zip_with(spans["start"], sort_array(spans["end"]), make_span)
    # Wrap in a one-element array so Spark evaluates the pairs once instead of on every neighbour lookup.
    return transform(
        array(paired), lambda pairs: merge_adjacent_spans(pairs, overlaps_or_touches)
    )[0]


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove the spans from `content` and concatenate the remaining bytes. The spans must not overlap."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: extract_span(content, start, end).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
