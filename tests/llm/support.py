"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lendlens.sources.tables import create_local_df

SYLLABLES = ("ta", "ne", "ri", "so", "mu", "lé", "ko", "ba", "di", "vö", "an", "el")
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "node",
    "key",
    "marks",
    "mark",
    "start",
    "end",
    "count",
    "first",
    "result",
    "label",
    "a.b",
)
INSULTS = ("grumpox", "zwerch", "fliptwit", "quagwump", "crudj")
# Texts built from characters and sequences that a tokenizer's split pattern treats specially.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            *"   \n\n\t\r\x1c\x00\x85\xa0\u1680\u2003\u3000..,,''sdZé×中٣7!\u0558\U0001f600",
            "the",
            "ll",
            "<|endoftext|>",
        ]
    ),
    max_size=40,
).map("".join)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def insulting(seed: int, count: int) -> str:
    """Generate text in which about one word in fifty is a synthetic insult."""
    rng = random.Random(seed)
    tokens = words(seed, count)
    for _ in range(2 + count // 50):
        tokens.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, a null ID, a duplicate row and an ID with two texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, prose(9004, 200_000)),
        (None, prose(9005, 80)),
        (9006, prose(9006, 80)),
        (9006, prose(9006, 80)),
        (9007, prose(9007, 80)),
        (9007, prose(9008, 80)),
        (-9009, "\x00 \U0001f600 中文 İẞ\r\n"),
    ]


def with_clutter(rows: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns and with `names`."""
    return rows.select(
        "*",
        *(
            lit("clutter").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *names)
            if name not in rows.columns
        ),
    )


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, rows.select(*columns).collect()))


def find_connected_components(
    count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest reachable node for each node in `range(count)`, using naive label propagation."""
    labels, edges = list(range(count)), list(edges)
    while unconverged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unconverged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
