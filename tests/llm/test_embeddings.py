"""Test the inverted multi-index and its near-duplicate edges against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from lendlens.llm import embeddings
from lendlens.llm.cores import NO_CORE, Cores
from lendlens.llm.embeddings import estimate_edge_recall, find_near_duplicate_vectors
from lendlens.llm.multi_index import MultiIndex, l2_normalise
from lendlens.sources.tables import create_local_df
from tests.llm.support import collect_multiset, find_connected_components, with_clutter

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def planted():
    """Return 3,000 vector rows and their ground-truth adjacency matrix.

    A third form one large cluster; the rest form small clusters with cosine similarities near the threshold.
    """
    rng = np.random.default_rng(1)
    cluster_ids = np.concatenate([np.zeros(1000, int), rng.integers(1, 700, 2000)])
    vectors = l2_normalise(rng.normal(size=(700, 32)))[cluster_ids] + rng.normal(
        0, 0.022, (3000, 32)
    )
    vectors = (vectors * rng.uniform(0.1, 9, (3000, 1))).astype(np.float32)
    labels = (cluster_ids + (rng.random(3000) < 0.1)) % 3
    adjacency = (
        (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(3000, dtype=bool)
    )
    return list(zip(range(3000), vectors.tolist(), labels.tolist())), adjacency


def test_traversal_visits_exactly_the_cells_within_slack_in_distance_order():
    vectors = l2_normalise(np.random.default_rng(0).normal(size=(500, 16)))
    index = MultiIndex.fit(vectors, 12, threshold=0.9, recall=0.99)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    rows, cells = np.concatenate(list(index.traverse(vectors)), axis=1)
    for row, vector in enumerate(vectors):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert (
            cells[rows == row].tolist()
            == np.argsort(distances)[
                : (distances <= distances.min() + index.slack).sum()
            ].tolist()
        )
    assert 1 < len(rows) / len(vectors) < len(centroids) / 3


def test_edges_have_high_recall_and_no_false_positives_for_any_tile_size(
    spark, planted
):
    rows, adjacency = planted
    vectors_df = create_local_df(spark, rows, SCHEMA).repartition(3)
    result_df = find_near_duplicate_vectors(vectors_df).cache()
    _, degrees, components, is_kept = np.array(result_df.orderBy("vec_id").collect()).T
    true_degrees = adjacency.sum(axis=1)
    true_components = np.array(
        find_connected_components(len(rows), zip(*np.nonzero(np.triu(adjacency))))
    )

    assert (degrees <= true_degrees).all()
    assert degrees[1000:].sum() >= 0.97 * true_degrees[1000:].sum() > 2000
    assert degrees[:1000].sum() >= 0.97 * true_degrees[:1000].sum()
    assert (true_components[components] == true_components).all()
    assert (components == true_components).mean() > 0.98
    assert (is_kept == (components == np.arange(len(rows)))).all()
    assert (
        estimate_edge_recall(vectors_df, result_df, every=10, block_rows=150)
        == degrees[::10].sum() / true_degrees[::10].sum()
    )
    assert collect_multiset(
        find_near_duplicate_vectors(vectors_df, tile_rows=50), "*"
    ) == collect_multiset(result_df, "*")


def test_all_pairs_within_a_core_meet_similarity_threshold():
    angles = np.random.default_rng(2).uniform(0, 1, 2000)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    core_ids = Cores.fit(vectors, threshold=0.98, least_share=0.1).of(vectors)
    same_core = (core_ids[:, None] == core_ids) & (core_ids != NO_CORE)
    assert 0.98 <= (vectors @ vectors.T)[same_core].min() < 0.981


def test_edges_are_exact_across_core_boundary(spark):
    rng = np.random.default_rng(3)
    vectors = 0.25 + rng.normal(size=(1500, 16)) * rng.uniform(0, 0.05, (1500, 1))
    vectors = np.concatenate([vectors, vectors[:200]]).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    vectors_df = create_local_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    # A sample this small produces a single index cell, so the search is exhaustive.
    actual = (
        find_near_duplicate_vectors(vectors_df, sample_values=16 * 16, tile_rows=100)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == find_connected_components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency)))
    )


def test_dense_cluster_is_connected_without_pairwise_comparison(spark, monkeypatch):
    original_tiles = embeddings._tiles
    tile_counts = []

    def spy_on_tiles(*args):
        tiles = original_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    vectors = 0.25 + np.random.default_rng(4).normal(0, 0.002, (20_000, 16))
    vectors_df = create_local_df(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    assert collect_multiset(
        find_near_duplicate_vectors(vectors_df), "n_links", "component_id"
    ) == {(19_999, 0): 20_000}
    assert tile_counts == [0]


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_connected(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, float("nan"), 3.0],
        [float("inf"), 2.0, 3.0],
    ] * 2
    isolated_rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(
            [*invalid_vectors, [1.0, 2.0], [*valid_vector, 0.0]], 100
        )
    ]
    isolated_rows += [
        (200, valid_vector, None),
        (201, valid_vector, None),
        (202, valid_vector, 2),
    ]
    connected_rows = [
        (5, valid_vector, 1),
        (5, valid_vector, 1),
        (7, [1e30, 2e30, 3.1e30], 1),
        (None, [1e-30, 2e-30, 3e-30], 1),
    ]
    vectors_df = with_clutter(
        create_local_df(spark, isolated_rows + connected_rows, SCHEMA),
        "vector",
        "kind",
        "content",
        "usable",
        "kept",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows] + [
        (vec_id, 3, 5, vec_id == 5) for vec_id, _, _ in connected_rows
    ]
    assert collect_multiset(find_near_duplicate_vectors(vectors_df), "*") == Counter(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).collect() == []
    )
