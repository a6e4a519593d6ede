"""Test pigeonhole matching against a dynamic-programming edit distance reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlens.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_contamination,
    normalise,
)
from lendlens.llm.edit_distance import (
    min_edit_distance,
    min_edit_distances,
    symbol_masks,
)
from lendlens.sources.tables import create_local_df
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_clutter,
)

BENCHMARK_ITEMS = [prose(500 + index, 8 + 9 * index) for index in range(6)]


def reference_edit_distance(pattern, text):
    code_points = np.array([ord(char) for char in text], int)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_length, char in enumerate(pattern, 1):
        row = np.concatenate(
            [
                [prefix_length],
                np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))),
            ]
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def corrupt_text(text, num_edits, rng):
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["x", "", "y" + text[position]])
            + text[position + 1 :]
        )
    return text


def make_benchmark_df(spark, extra_rows=()):
    return create_local_df(
        spark, [*enumerate(BENCHMARK_ITEMS), *extra_rows], "item_id long, text string"
    )


@given(st.text("ab", min_size=1, max_size=150), st.text("abc", max_size=150))
@settings(deadline=None)
def test_bit_parallel_distances_match_reference(pattern, text):
    assert min_edit_distance(
        symbol_masks(pattern), len(pattern), text
    ) == reference_edit_distance(pattern, text)
    short_pattern = (pattern * 64)[: 64 if len(pattern) > 5 else len(pattern)]
    masks = np.array(
        [symbol_masks(short_pattern).get(char, 0) for char in text], np.uint64
    ).reshape(-1, 1)
    assert min_edit_distances(masks, np.array([len(short_pattern)]))[
        0
    ] == reference_edit_distance(short_pattern, text)


@pytest.mark.parametrize("error_rate", [0.0, 0.01, 0.1, 0.25])
def test_finds_exactly_the_items_within_max_edit_distance(error_rate):
    rng, texts = random.Random(4), []
    for seed in range(90):
        item = rng.choice(BENCHMARK_ITEMS)
        leak = corrupt_text(
            item, rng.randint(0, int(1.5 * error_rate * len(item)) + 1), rng
        )
        texts.append(
            normalise(
                (
                    prose(seed, rng.choice([0, 20]))
                    + leak
                    + prose(-seed, rng.choice([0, 20]))
                ).encode()
            )
        )
    actual = ItemMatcher(list(enumerate(BENCHMARK_ITEMS)), error_rate).matches(
        [text.encode() for text in texts]
    )
    distances = [
        [reference_edit_distance(item, text) for item in BENCHMARK_ITEMS]
        for text in texts
    ]
    expected = [
        [
            (item_id, distance)
            for item_id, distance in enumerate(row)
            if distance <= int(error_rate * len(BENCHMARK_ITEMS[item_id]))
        ]
        for row in distances
    ]
    assert [sorted(matches) for matches in actual] == expected
    assert 20 < sum(map(bool, expected)) < 90


@pytest.mark.parametrize("error_rate", [0.0, 0.1, 0.25])
def test_finds_exactly_the_passages_within_max_edit_distance(error_rate):
    rng, item, texts = random.Random(5), BENCHMARK_ITEMS[2], []
    words = item.split()
    passages = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    for seed in range(80):
        excerpt = " ".join(words[rng.randrange(14) :][: rng.randint(8, 26)])
        leak = corrupt_text(
            excerpt, rng.randint(0, int(1.5 * error_rate * len(excerpt))), rng
        )
        texts.append(normalise(f"{prose(seed, rng.choice([0, 9]))} {leak}".encode()))
    texts += passages

    def get_match_distances(patterns, text):
        return [
            distance
            for pattern in patterns
            if (distance := reference_edit_distance(pattern, text))
            <= int(error_rate * len(pattern))
        ]

    expected = [
        [
            (7, distance)
            for distance in sorted(
                get_match_distances([item], text) or get_match_distances(passages, text)
            )[:1]
        ]
        for text in texts
    ]
    assert (
        ItemMatcher([(7, item)], error_rate, passage_words=13).matches(
            [text.encode() for text in texts]
        )
        == expected
    )
    assert 30 < sum(map(bool, expected)) < len(texts)


def test_finds_passages_in_unsegmented_cjk_text(spark):
    # Synthetic item made of CJK ideographs in code point order.
    item = "".join(map(chr, range(0x4E00, 0x4E50)))
    docs = create_documents_df(spark, [(1, item[21:51]), (2, item[21:31])])
    assert collect_multiset(
        drop_contaminated(docs, make_benchmark_df(spark, [(9, item)])), "doc_id"
    ) == {(2,): 1}


@pytest.mark.parametrize("block_characters", [1_000_000, 500])
def test_finds_contamination_regardless_of_case_and_formatting(spark, block_characters):
    rows = [
        (1, prose(1, 40) + " " + BENCHMARK_ITEMS[1].upper().replace(" ", ",\n ") + "."),
        (
            2,
            BENCHMARK_ITEMS[2]
            + " and "
            + BENCHMARK_ITEMS[5][:90]
            + "q"
            + BENCHMARK_ITEMS[5][91:],
        ),
        (3, BENCHMARK_ITEMS[4][: len(BENCHMARK_ITEMS[4]) // 2]),
        (4, BENCHMARK_ITEMS[4][len(BENCHMARK_ITEMS[4]) // 2 :]),
        (5, prose(5, 250_000) + " " + BENCHMARK_ITEMS[3]),
        (None, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (20, None),
            (21, ""),
            (22, "ta"),
            (23, BENCHMARK_ITEMS[1]),
            (None, BENCHMARK_ITEMS[1]),
        ],
    )
    docs = with_clutter(
        create_documents_df(spark, rows + make_edge_case_rows()), "matches", "found"
    )
    actual = find_contamination(
        docs, with_clutter(benchmark_df), block_characters=block_characters
    ).collect()
    assert len(actual) == len(rows + make_edge_case_rows())
    assert all(
        ((22, 0) in row.matches)
        == ("ta" in re.findall(r"\w+", (row.text or "").lower()))
        for row in actual
    )
    other_matches = [
        (row.doc_id, *(tuple(match) for match in row.matches if match != (22, 0)))
        for row in actual
    ]
    assert Counter(row for row in other_matches if row[1:]) == {
        (1, (1, 0)): 1,
        (2, (2, 0), (5, 1)): 1,
        (3, (4, 0)): 1,
        (4, (4, 0)): 1,
        (5, (3, 0)): 1,
        (None, (0, 0)): 2,
    }


def test_short_items_match_exactly_and_on_word_boundaries(spark):
    # The questions and sentences are synthetic.
    benchmark_df = create_local_df(
        spark,
        [(1, "Who is Zorb?"), (2, "x^2+y=7"), (3, "猫有几条腿"), (4, "?!")],
        "item_id long, text string",
    )
    expected = {
        "who is zorb": [(1, 0)],
        "So, WHO is\nZorb? Solve x^2 + y = 7.": [(1, 0), (2, 0)],
        "请问猫有几条腿呢": [(3, 0)],
        "请问who is Zorb呢": [(1, 0)],
        "who is zorba": [],
        "who is zorp": [],
        "ax^2+y=7": [],
        "x^2+y=75": [],
        "狗有几条腿": [],
        "?!": [],
        "": [],
    }
    actual = find_contamination(
        create_documents_df(spark, enumerate(expected)), benchmark_df
    ).collect()
    assert {row.text: list(map(tuple, row.matches)) for row in actual} == expected


def test_preserves_clean_documents(spark):
    docs = with_clutter(
        create_documents_df(
            spark, [(1, BENCHMARK_ITEMS[3]), (2, prose(2, 50)), (3, None)]
        ),
        "matches",
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert collect_multiset(clean_df, "doc_id", "matches") == {
        (2, "clutter"): 1,
        (3, "clutter"): 1,
    }


def test_empty_tables_match_nothing(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, BENCHMARK_ITEMS[3])]),
            make_benchmark_df(spark).limit(0),
        ).count()
        == 1
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
