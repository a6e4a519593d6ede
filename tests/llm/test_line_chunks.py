"""Tests for content-defined line chunking and chunk deduplication against a reference implementation."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from lendlens.llm import line_chunks
from lendlens.llm.line_chunks import find_candidate_chunks, gaps, remove_repeated_chunks
from lendlens.llm.staging import staging
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_clutter,
)


def make_lines(seed, count):
    return "".join(prose(1000 * seed + i, 6) + "\n" for i in range(count))


def get_chunks(spark, texts):
    """Return each text's chunks, duplicating the corpus so that only local minima are boundaries."""
    with staging(spark, "test") as stage:
        chunks = (
            find_candidate_chunks(
                create_documents_df(spark, enumerate(texts * 2)), 2, stage
            )
            .orderBy("start")
            .collect()
        )
    return [
        [chunk for chunk in chunks if chunk.doc.id == doc_id]
        for doc_id in range(len(texts))
    ]


def reference_chunks(content, counts):
    line_gaps = gaps(content)
    values = [
        None,
        *(value if counts[value] > 1 else None for value, *_ in line_gaps),
        None,
    ]

    def is_boundary(index):
        before, current, after = neighborhood = values[index : index + 3]
        return current is None or None not in neighborhood and before > current < after

    for boundary, indices in groupby(range(len(line_gaps)), is_boundary):
        if not boundary:
            chunk_gaps = [line_gaps[index] for index in indices]
            yield chunk_gaps[0][2], *chunk_gaps[-1][3:], len(chunk_gaps) + 1


def reference_chunk_removal(rows):
    counts = Counter(
        value for _, text in set(rows) for value, *_ in gaps((text or "").encode())
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        segments = []
        offset = 0
        n_removed = 0
        for start, content_end, end, n_lines in reference_chunks(content, counts):
            if content[start:content_end] in seen:
                segments.append(content[offset:start])
                offset, n_removed = end, n_removed + n_lines
            seen.add(content[start:content_end])
        results[doc_id, text] = (
            doc_id,
            text and b"".join([*segments, content[offset:]]).decode(),
            n_removed,
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("window", [2, 3, 5])
def test_gap_hash_depends_only_on_lines_in_window(window):
    baseline, shifted = (
        [gap[0] for gap in gaps((prefix + make_lines(1, 12)).encode(), window)]
        for prefix in ("", make_lines(2, 7))
    )
    assert baseline[window - 2 :] == shifted[7 + window - 2 :]
    assert len(set(shifted)) == len(shifted) == 18


def test_chunks_are_multiline_and_cover_text(spark):
    text = (make_lines(1, 300) + "\n \n" + make_lines(2, 300)).encode()
    (chunks,) = get_chunks(spark, [text.decode()])
    assert b"".join(text[chunk.start : chunk.end] for chunk in chunks) == text
    assert min(chunk.n_lines for chunk in chunks) == 2
    assert 150 < len(chunks) < 250


def test_chunk_boundaries_are_shift_invariant(spark):
    passage = make_lines(1, 40)
    texts = [
        passage,
        *(
            make_lines(10 + shift, shift) + passage + make_lines(20 + shift, 3)
            for shift in range(1, 8)
        ),
    ]
    baseline, *shifted = (
        [text.encode()[chunk.start : chunk.content_end] for chunk in chunks]
        for text, chunks in zip(texts, get_chunks(spark, texts))
    )
    inner_chunks = set(baseline[1:-1])
    assert len(inner_chunks) > 8
    assert all(inner_chunks <= set(contents) for contents in shifted)


def test_embedded_multiline_duplicates_are_fully_removed(spark):
    rows, expected = [], {}
    for length in range(1, 12):
        for copy in range(4):
            doc_id = 10 * length + copy
            passage = make_lines(length, length)
            prefix = make_lines(200 + doc_id, copy)
            suffix = make_lines(400 + doc_id, 3 - copy)
            rows.append((doc_id, prefix + passage + suffix))
            expected[doc_id] = (
                prefix + (passage if copy == 0 or length == 1 else "") + suffix
            )
    assert (
        dict(
            remove_repeated_chunks(create_documents_df(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_duplicates_require_matching_blank_lines(spark):
    compact = "first\nsecond"
    spaced = "first\n\nsecond"
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, enumerate([compact, spaced, spaced, compact]))
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: compact,
        1: spaced,
        2: "",
        3: "",
    }


def test_deduplication_keeps_only_first_occurrence(spark):
    passage = make_lines(1, 20)
    rows = [
        (
            doc_id,
            make_lines(100 + doc_id, doc_id % 5)
            + passage
            + make_lines(200 + doc_id, 2),
        )
        for doc_id in range(40)
    ]
    rows += [
        (50, make_lines(2, 9)),
        (50, make_lines(2, 9)),
        (51, make_lines(2, 9).rstrip()),
        (None, make_lines(2, 9)),
    ]
    rows += [
        (60, make_lines(3, 12) * 4000),
        (61, "one line"),
        (62, "one line"),
        (63, make_lines(4, 30)),
        *make_edge_case_rows(),
    ]
    docs = with_clutter(
        create_documents_df(spark, rows), "n_lines_removed", "chunks", "digest"
    )
    deduped_df = remove_repeated_chunks(docs).cache()
    assert collect_multiset(
        deduped_df, "doc_id", "text", "n_lines_removed"
    ) == reference_chunk_removal(rows)
    texts = dict(deduped_df.select("doc_id", "text").collect())
    assert (texts[0], texts[50], texts[51], texts[62]) == (
        rows[0][1],
        make_lines(2, 9),
        "",
        "one line",
    )
    assert len(texts[60]) < 3 * len(make_lines(3, 12))
    assert collect_multiset(deduped_df, "doc", "digest") == {
        ("clutter", "clutter"): len(rows)
    }


def test_hash_collisions_do_not_remove_chunks(spark, monkeypatch):
    original_later_copies = line_chunks._later_copies

    def simulate_collision(docs, window):
        return original_later_copies(docs, window).withColumn(
            "mark", col("mark").withField("original", lit(b"other bytes"))
        )

    monkeypatch.setattr(line_chunks, "_later_copies", simulate_collision)
    deduped_df = remove_repeated_chunks(
        create_documents_df(spark, [(1, make_lines(1, 9)), (2, make_lines(1, 9))])
    )
    assert collect_multiset(deduped_df, "text", "n_chunks_removed") == {
        (make_lines(1, 9), 0): 2
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
