"""Tests for the run-length index and repeated substring removal against brute-force references."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.llm import anchors
from lendlens.llm.arrays import flatten_bytes
from lendlens.llm.repeats import remove_repeats
from lendlens.llm.run_index import RunIndex
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_clutter,
)

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def reference_repeat_removal(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text) + 2, bool)
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removed_mask[start + 1 : start + 1 + length] = True
        spans = np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist()
        yield doc_id, len(text), tuple(map(tuple, spans)), np.frombuffer(
            text, np.uint8
        )[~removed_mask[1:-1]].tobytes()


def run_repeat_removal(docs, **options):
    rows = remove_repeats(docs, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in rows
    )


def make_repetitive_corpus():
    rng = random.Random(3)
    passage = prose(1, 70)
    long_text = prose(2, 1500)
    ascii_text = prose(3, 200).replace("é", "e").replace("ö", "o")
    texts = [
        prose(100 + n, rng.randint(0, 60))
        + passage[rng.randint(0, 60) :]
        + prose(200 + n, 30)
        for n in range(30)
    ]
    texts += [
        long_text,
        long_text,
        long_text[:3000] + "!" + long_text[3001:],
        "a" * 200,
        "b" * 201,
        "cd" * 3000,
        passage * 4,
    ]
    texts += [
        "<" + ascii_text[:199] + ">",
        "[" + ascii_text[:199] + "]",
        "<" + ascii_text[300:500] + ">",
        "[" + ascii_text[300:500] + "]",
    ]
    # Split a string across adjacent documents; matches must not cross the document boundary.
    texts += [ascii_text[600:700], ascii_text[700:800], ascii_text[600:800]]
    return list(enumerate(texts))


@given(BYTE_STRING_LISTS)
@settings(deadline=None, max_examples=200)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    comparisons = (
        (suffix, suffixes[:i] + suffixes[i + 1 :]) for i, suffix in enumerate(suffixes)
    )
    expected = [
        max((len(os.path.commonprefix([suffix, other])) for other in others), default=0)
        for suffix, others in comparisons
    ]
    assert (
        RunIndex(*flatten_bytes(pa.array(strings))).matching_statistics().tolist()
        == expected
    )


def test_duplicates_do_not_increase_run_count():
    text = prose(1, 200).encode()
    single_index, repeated_index = (
        RunIndex(*flatten_bytes(pa.array([text] * count))) for count in (1, 50)
    )
    assert (
        len(repeated_index.symbols)
        == len(repeated_index.tail_samples)
        == len(single_index.symbols)
    )


@given(BYTE_STRING_LISTS, st.integers(1, 12))
@settings(deadline=None)
def test_each_window_maps_to_one_segment_with_content_defined_anchor(
    strings, ngram_size
):
    assignments = [
        (text_index, offset, strings[text_index][offset : offset + 12], anchor)
        for batch in anchors.iter_anchored_segments(
            *flatten_bytes(pa.array(strings)), 12, ngram_size
        )
        for text_index, start, end, anchor, _ in zip(*batch)
        for offset in range(start, end - 11)
    ]
    assert [assignment[:2] for assignment in assignments] == [
        (i, start)
        for i, string in enumerate(strings)
        for start in range(len(string) - 11)
    ]
    assert len({assignment[2:] for assignment in assignments}) == len(
        {assignment[2] for assignment in assignments}
    )


def test_removal_matches_brute_force_including_edge_cases(spark):
    rows = make_repetitive_corpus() + make_edge_case_rows()
    docs = with_clutter(
        create_documents_df(spark, rows), "kept", "n_bytes", "all", "shard"
    )
    assert run_repeat_removal(docs) == Counter(reference_repeat_removal(rows, 200))


@pytest.mark.parametrize(("length", "crowd"), [(200, 3), (17, 2)])
def test_skewed_anchors_do_not_change_results(spark, length, crowd):
    rows = make_repetitive_corpus() + [(7, prose(1, 70))] * 2
    assert run_repeat_removal(
        create_documents_df(spark, rows), min_length=length, crowd=crowd
    ) == Counter(reference_repeat_removal(rows, length))


def test_empty_input_returns_no_rows(spark):
    assert not run_repeat_removal(create_documents_df(spark, []))
