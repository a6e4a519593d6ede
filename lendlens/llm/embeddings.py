"""Near-duplicate embedding detection using an inverted multi-index and exact cosine verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to one cell within its label and probes
the nearby cells with a higher id, so a pair is compared at most once. Skewed cells are split across tasks into
tiles of assigned vectors (`resident`) by probing vectors (`visitor`). Each tile emits link counts and a spanning
forest instead of its pairs. Comparisons within the core of a dense cluster are skipped, so the cost of a cluster
of near-identical vectors is linear in its size.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlens.llm.arrays import (
    group_offsets,
    list_array,
    lengths_to_offsets,
    sizes,
    rebatch_by_group,
)
from lendlens.llm.components import compute_star_edges, with_component_min
from lendlens.llm.cores import NO_CORE, Cores
from lendlens.llm.documents import annotate
from lendlens.llm.multi_index import MultiIndex, fold_to_width, l2_normalise
from lendlens.llm.sampling import bottom_k_sample
from lendlens.llm.staging import Stage, materialise_result, staging

_ROWS_PER_CELL = 256
_SAMPLE_ROWS_PER_CODEWORD = 16
_BATCH_ROWS = 1024
_MIN_CORE_SIZE = 512


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_routing_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = sizes(vectors)
    routing_vectors = np.empty((len(vectors), width))
    for length in np.unique(lengths):
        routing_vectors[lengths == length] = fold_to_width(
            _to_matrix(vectors.filter(lengths == length)), width
        )
    return routing_vectors


def _with_vector_metadata(embeddings: DataFrame) -> DataFrame:
    """Return each row's `vector`, `kind` (hash of label and length) and 128-bit `content` hash; null if invalid."""
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    kind = xxhash64("label", size("embedding"))
    content = struct(
        xxhash64(kind, "embedding").alias("high"),
        xxhash64("embedding", kind).alias("low"),
    )
    columns = {"vector": col("embedding"), "kind": kind, "content": content}
    rows = embeddings.select("vec_id", "embedding", "label", is_valid.alias("usable"))
    return rows.select(
        "vec_id",
        *(when(col("usable"), value).alias(name) for name, value in columns.items())
    )


def _fit_index(
    distinct_df: DataFrame, threshold: float, recall: float, sample_values: int
) -> tuple[MultiIndex, Cores]:
    count, width = distinct_df.agg(F.count("*"), F.max(size("vector"))).first()
    sample_df = bottom_k_sample(
        distinct_df, count, col("content.high"), max(1, sample_values // width)
    )
    sample = _to_routing_vectors(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(),
        width + width % 2,
    )
    n_codewords = min(
        math.sqrt(count / _ROWS_PER_CELL), len(sample) / _SAMPLE_ROWS_PER_CODEWORD
    )
    index = MultiIndex.fit(sample, math.ceil(n_codewords), threshold, recall)
    return index, Cores.fit(sample, threshold, _MIN_CORE_SIZE / count)


def _place(shared: Broadcast, vectors: pa.Array) -> list:
    """Return each vector's cells (its assigned cell, then nearby cells with higher ids) and its core."""
    index, cores = shared.value
    routing = _to_routing_vectors(vectors, index.width)
    rows, cells = np.concatenate(list(index.traverse(routing)), axis=1)
    probe_mask = cells >= cells[rows]
    rows, cells = rows[probe_mask], cells[probe_mask]
    return [
        list_array(
            cells[np.argsort(rows, kind="stable")],
            lengths_to_offsets(np.bincount(rows)),
        ),
        cores.of(routing),
    ]


def _assign_cells_and_cores(
    distinct_df: DataFrame, index: MultiIndex, cores: Cores
) -> DataFrame:
    assign = partial(
        _place, distinct_df.sparkSession.sparkContext.broadcast((index, cores))
    )
    return annotate(
        distinct_df,
        assign,
        "cells array<long>, core long",
        _BATCH_ROWS * index.width,
        col("vector"),
    )


def _compute_tile_grids(probes: DataFrame, tile_rows: int) -> DataFrame:
    """Compute the tile grid size (`rows`, `columns`) per cell and `host`, the core of the assigned vectors."""
    counts = probes.groupBy("kind", "cell", col("core").alias("host")).agg(
        count_if(col("step") == 0).alias("residents"), F.count("*").alias("visitors")
    )
    n_same_core = when(col("host") != NO_CORE, col("visitors")).otherwise(0)
    n_probes = F.sum("visitors").over(Window.partitionBy("kind", "cell")) - n_same_core
    grid_shape = {
        "rows": ceil(col("residents") / tile_rows),
        "columns": ceil(n_probes / tile_rows),
    }
    return (
        counts.withColumns(grid_shape)
        .filter("rows > 0 AND columns > 0")
        .drop("residents", "visitors")
    )


def _tiles(placed: DataFrame, tile_rows: int, stage: Stage) -> DataFrame:
    """Return one row per tile and vector, flagged as assigned (`resident`), probing (`visitor`) or both."""
    probes = placed.select(
        "node",
        "copies",
        "vector",
        "kind",
        "core",
        posexplode("cells").alias("step", "cell"),
    )
    in_own_cell = col("step") == 0
    same_core = col("core") == col("host")
    is_assigned = in_own_cell & same_core
    is_probe = ~same_core | (col("host") == NO_CORE)
    row, column = (
        pmod(xxhash64("node", lit(axis)), axis) for axis in ("rows", "columns")
    )
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda i: i * col("columns") + column
    )
    row_tiles = transform(
        sequence(lit(0), col("columns") - 1), lambda j: row * col("columns") + j
    )
    tile_ids = when(is_assigned & is_probe, array_union(column_tiles, row_tiles))
    tile_ids = tile_ids.when(is_assigned, row_tiles).when(is_probe, column_tiles)
    exploded = probes.join(
        stage(_compute_tile_grids(probes, tile_rows)), ["kind", "cell"]
    ).withColumn("number", explode(tile_ids))
    return exploded.select(
        xxhash64("kind", "cell", "host", "number").alias("tile"),
        "kind",
        "node",
        "copies",
        "vector",
        (is_assigned & (floor(col("number") / col("columns")) == row)).alias(
            "resident"
        ),
        (is_probe & (col("number") % col("columns") == column)).alias("visitor"),
        in_own_cell.alias("at_home"),
    )


def _build_intra_core_edges(placed: DataFrame, stage: Stage) -> DataFrame:
    """Link each core member to the core's smallest node and count the input rows of the other members."""
    members = placed.filter(col("core") != NO_CORE)
    cores = stage(
        members.groupBy("kind", "core").agg(
            F.min("node").alias("parent"), F.sum("copies").alias("total")
        )
    )
    return members.join(cores, ["kind", "core"]).selectExpr(
        "node", "parent", "total - copies AS links"
    )


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return a 3 x N array of the tile's linked nodes, their spanning forest parents and their linked row counts."""
    nodes, copies, is_assigned, is_probe, in_own_cell = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "resident", "visitor", "at_home")
    )
    vectors = l2_normalise(_to_matrix(tile["vector"]))
    src, dst = np.nonzero(vectors[is_assigned] @ vectors[is_probe].T >= threshold)
    src = np.flatnonzero(is_assigned)[src]
    dst = np.flatnonzero(is_probe)[dst]
    # Two vectors assigned to the same cell match in both directions, so keep only one edge.
    keep_mask = ~in_own_cell[dst] | (nodes[dst] < nodes[src])
    src, dst = src[keep_mask], dst[keep_mask]
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    children, roots = compute_star_edges(src, dst)
    parents = nodes.copy()
    parents[children] = nodes[roots]
    return np.stack([nodes, parents, link_counts.astype(np.int64)])[:, link_counts > 0]


def _verify_partition(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile", 8 * _BATCH_ROWS):
        offsets = group_offsets(batch["tile"].to_numpy(), batch["kind"].to_numpy())
        edges = np.concatenate(
            [
                _verify_tile(batch[start:end], threshold)
                for start, end in pairwise(offsets)
            ],
            axis=1,
        )
        yield pa.record_batch(list(edges), names=["node", "parent", "links"])


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.99,
    sample_values: int = 1 << 22,
    tile_rows: int = 512,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    Two rows are linked if they share a `label`, the index selects them as a candidate pair, and the cosine
    similarity of their `embedding` is at least `threshold` in double precision. Enough cells are probed to find an
    estimated `target_recall` of the pairs exactly at the threshold; `estimate_edge_recall` measures the actual
    recall. The codebooks are fitted on a sample of at most `sample_values` vector elements, but every row is
    indexed. `component_id` is the smallest id in the connected component.

    A row has no links if its label is null or its vector is null, empty, all zeros, or has a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows count separately and link to each other.
    A row with a null id is linked as usual but is kept only if every id in its component is null. Other columns
    are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < target_recall <= 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    rows = _with_vector_metadata(embeddings)
    valid_df = rows.filter("content IS NOT NULL")
    vec_id = col("vec_id").cast("long")
    results = rows.filter("content IS NULL").select(
        "vec_id", lit(0).cast("long").alias("n_links"), vec_id.alias("component_id")
    )
    with staging(embeddings.sparkSession, "embeddings") as stage:
        deduplicated = valid_df.groupBy("content", "kind", "vector").agg(
            F.count("*").alias("copies"), F.min(vec_id).alias("first")
        )
        distinct_df = stage(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        if not distinct_df.isEmpty():
            assigned = stage(
                _assign_cells_and_cores(
                    distinct_df,
                    *_fit_index(distinct_df, threshold, target_recall, sample_values)
                )
            )
            tiles = (
                _tiles(assigned, tile_rows, stage)
                .repartition("tile")
                .sortWithinPartitions("tile", "kind")
            )
            verified = tiles.mapInArrow(
                partial(_verify_partition, threshold),
                "node long, parent long, links long",
            )
            edges = stage(
                verified.unionByName(_build_intra_core_edges(assigned, stage))
            )
            forest = edges.filter("node != parent").select("node", "parent")
            members = with_component_min(
                distinct_df.drop("vector", "kind"), forest, stage
            )
            link_counts = members.join(
                edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            groups = link_counts.selectExpr(
                "content",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "smallest AS component_id",
            )
            results = results.unionByName(
                valid_df.join(
                    materialise_result(groups, "vector-groups"), "content"
                ).select(results.columns)
            )
    return results.withColumn("kept", vec_id.eqNullSafe(col("component_id")))


def _count_similar_pairs(
    queries: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kinds, n_pairs = batch["kind"].to_numpy(), 0
        for kind in queries.value.keys() & set(kinds.tolist()):
            vectors = l2_normalise(_to_matrix(batch["vector"].filter(kinds == kind)))
            for start in range(0, len(vectors), _BATCH_ROWS):
                n_pairs += int(
                    (
                        vectors[start : start + _BATCH_ROWS] @ queries.value[kind].T
                        >= threshold
                    ).sum()
                )
        yield pa.record_batch({"pairs": [n_pairs]})


def estimate_edge_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.98,
    every: int = 100,
    block_rows: int = 4096,
) -> float:
    """Return the link recall of `results` on rows whose id is divisible by `every`, or 1 if they have no true links.

    The sampled rows are compared with all rows by brute force, about `block_rows` of them per scan.
    """
    rows = _with_vector_metadata(embeddings).filter("content IS NOT NULL")
    is_query = col("vec_id") % every == 0
    with staging(embeddings.sparkSession, "recall") as stage:
        queries = stage(rows.filter(is_query))
        n_queries = queries.count()
        n_blocks, true_links = math.ceil(n_queries / block_rows), -n_queries
        for block in range(n_blocks):
            block_queries = queries.filter(
                pmod(xxhash64("vec_id"), lit(n_blocks)) == block
            )
            by_kind = (
                block_queries.groupBy("kind").agg(collect_list("vector")).collect()
            )
            queries_bc = embeddings.sparkSession.sparkContext.broadcast(
                {kind: l2_normalise(np.array(vectors)) for kind, vectors in by_kind}
            )
            pair_counts = rows.select("kind", "vector").mapInArrow(
                partial(_count_similar_pairs, queries_bc, threshold), "pairs long"
            )
            true_links += pair_counts.agg(F.sum("pairs")).first()[0]
            queries_bc.unpersist()
    return (
        results.filter(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )
