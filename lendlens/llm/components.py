"""Connected components over a distributed edge list."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lendlens.llm.staging import Stage

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with one edge from every other node to its smallest node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(indices, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], limit: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of edges into stars, flushing whenever more than `limit` edges are buffered."""
    buffer, edge_count = [], 0
    for edge_batch in edges:
        buffer.append(edge_batch)
        edge_count += len(edge_batch[0])
        if edge_count > limit:
            yield _build_star_batch(buffer)
            buffer, edge_count = [], 0
    if edge_count:
        yield _build_star_batch(buffer)


def _build_star_batch(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(compute_star_edges(*np.concatenate(edges, axis=1))),
        names=["node", "parent"],
    )


def _contract_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        ((batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches),
        limit,
    )


def find_component_roots(
    edges: DataFrame, stage: Stage, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` in the edge list with its `root`, the smallest node in its component.

    Each iteration contracts every partition's edges into stars, then repoints each edge to its smallest grandparent.
    Edges are partitioned by child, never by parent, so the root of a huge component does not become a hot key.
    """
    edges = stage(edges)
    edge_count = edges.count()
    while True:
        num_partitions = math.ceil(edge_count / links_per_task)
        partitioned = (
            edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        partitioned = partitioned.sortWithinPartitions("node")
        edges = stage(
            partitioned.mapInArrow(
                partial(_contract_partition, 2 * EDGES_PER_TASK), EDGE_SCHEMA
            )
        )
        parent_bounds = stage(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("highest")
            )
        )
        grandparents = parent_bounds.select(
            col("node").alias("parent"), col("root").alias("grandparent")
        )
        if (
            parent_bounds.filter("root != highest").isEmpty()
            and edges.join(grandparents, "parent").isEmpty()
        ):
            return parent_bounds.select("node", "root")
        edge_count = edges.count()
        edges = edges.join(grandparents, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def with_component_min(nodes: DataFrame, edges: DataFrame, stage: Stage) -> DataFrame:
    """Add `smallest`, the minimum of `first` over each node's component. Expects one row per `node`."""
    with_roots = nodes.join(
        find_component_roots(edges, stage), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    with_roots = stage(with_roots)
    component_mins = stage(
        with_roots.groupBy("root").agg(F.min("first").alias("smallest"))
    )
    return with_roots.join(component_mins, "root").drop("root")
