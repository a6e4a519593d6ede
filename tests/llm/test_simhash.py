"""Tests for Golay keys, SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lendlens.llm import golay, simhash
from lendlens.llm.components import find_component_roots
from lendlens.llm.staging import staging
from lendlens.sources.tables import create_local_df
from tests.llm.support import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
    find_connected_components,
    with_clutter,
    words,
)


def reference_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[start : start + 3] for start in range(max(1, len(tokens) - 2))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def make_near_duplicates():
    rng, texts = random.Random(1), []
    for cluster, size in enumerate([90, 5, 2, 1, 1]):
        for _ in range(size):
            tokens = words(cluster, 400)
            for _ in range(rng.randint(0, 3)):
                tokens[rng.randrange(400)] = prose(rng.randrange(999), 1).upper()
            texts.append(" ".join(tokens))
    rng.shuffle(texts)
    return list(enumerate([*texts, "One", "oNE", "one\ttwo", "one two three"]))


def test_golay_decode_returns_codeword_within_three_bits():
    received = np.random.default_rng(0).integers(0, 1 << 23, 200_000)
    decoded = golay.decode(received)
    assert np.bitwise_count(decoded ^ received).max() == 3
    assert len(set(decoded)) == 4096
    assert set(np.bitwise_count(decoded)) == {0, 7, 8, 11, 12, 15, 16, 23}


@pytest.mark.parametrize("make_keys", [golay.fuzzy_keys, simhash.finer_keys])
@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(make_keys, distance):
    error_masks = [
        sum(1 << bit for bit in bits)
        for count in range(distance + 1)
        for bits in combinations(range(64), count)
    ]
    for original in np.random.default_rng(distance).integers(-(2**63), 2**63, (4, 1)):
        row_indices, keys = make_keys(
            original ^ np.array(error_masks, np.uint64).view(np.int64), distance
        )
        assert len(
            set(row_indices[np.isin(keys, make_keys(original, distance)[1])])
        ) == len(error_masks)


@pytest.mark.parametrize("tile_rows", [1024, 4])
def test_clusters_match_all_pairs_comparison(spark, tile_rows):
    rows = make_near_duplicates() + make_edge_case_rows()
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    labels = find_connected_components(len(rows), edges)
    ids_by_label = {
        label: [
            rows[i][0]
            for i, row_label in enumerate(labels)
            if row_label == label and rows[i][0] is not None
        ]
        for label in labels
    }
    expected = Counter(
        (row[0], f"{bits:016x}", min(ids_by_label[label], default=None))
        for row, bits, label in zip(rows, fingerprints, labels)
    )
    result_df = simhash.find_near_duplicates(
        with_clutter(create_documents_df(spark, rows), "fingerprint"),
        tile_rows=tile_rows,
    )
    assert (
        collect_multiset(result_df, "doc_id", "fingerprint", "component_id") == expected
    )
    assert len({fingerprints[a] for a, _ in edges}) > 20


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, prose(1, 50)),
        (2, prose(1, 50).replace(" ", "\n")),
        (None, prose(1, 50)),
        *make_edge_case_rows(),
    ]
    docs = with_clutter(create_documents_df(spark, rows), "kept", "component_id")
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (2, 9001, 9004, None, 9006, 9007, 9007, -9009)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        simhash.find_near_duplicates(create_documents_df(spark, []), max_distance=4)


def test_finds_connected_components_across_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((599, leaf) for leaf in range(200, 400))]
    edges += [(rng.randrange(400, 598), rng.randrange(400, 598)) for _ in range(90)]
    with staging(spark, "test") as stage:
        roots = dict(
            find_component_roots(
                create_local_df(spark, edges, "node long, parent long"),
                stage,
                links_per_task=100,
            ).collect()
        )
    assert roots == {
        node: root
        for node, root in enumerate(find_connected_components(600, edges))
        if node != root
    }
