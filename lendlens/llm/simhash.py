"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Fingerprints are deduplicated before key generation, so any number of exact duplicates costs one entry. Near
duplicates share most of their fuzzy keys, so hot buckets are re-bucketed with finer keys, and buckets that remain
skewed are split into tiles and compared across many tasks. Each task emits only a spanning forest of its edges.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    nullif,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lendlens.llm import golay
from lendlens.llm.arrays import rebatch_by_group
from lendlens.llm.components import EDGE_SCHEMA, contract_edges, with_component_min
from lendlens.llm.documents import (
    KEY_TYPE,
    MISSING_ID,
    annotate,
    document_key,
    temp_column_name,
)
from lendlens.llm.staging import Stage, materialise_result, staging

SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_BATCH_ROWS = 100_000
_WITNESSES_PER_TILE = 16

KeyGenerator = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than `shingle_words` words forms a
    single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
            for shift in range(shingle_size)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(SEED)),
            ">u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [[compute_simhash(text, shingle_words) for text in texts.to_pylist()]]


def finer_keys(
    fingerprints: np.ndarray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and blocking keys built by dropping each combination of `distance` bytes.

    Fingerprints within Hamming distance `distance` always share at least one key.
    """
    byte_indices = np.array(list(combinations(range(8), 8 - distance)))
    keys = np.zeros((len(fingerprints), len(byte_indices), 8), np.uint8)
    keys[..., -1] = np.arange(len(byte_indices))
    keys[..., : 8 - distance] = fingerprints.view(np.uint8).reshape(-1, 8)[
        :, byte_indices
    ]
    return (
        np.repeat(np.arange(len(fingerprints)), len(byte_indices)),
        keys.view(np.int64).ravel(),
    )


def _emit_blocking_keys(
    make_keys: KeyGenerator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        rows, keys = make_keys(nodes)
        yield pa.record_batch({"key": keys, "node": nodes[rows]})


def _find_close_pairs(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in rebatch_by_group(batches, "tile", _BATCH_ROWS):
        tiles = batch["tile"].to_numpy()
        nodes = batch["node"].to_numpy()
        rows, offset = np.arange(len(nodes)), 0
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(nodes)]
            rows = rows[tiles[rows] == tiles[rows + offset]]
            matched_rows = rows[
                np.bitwise_count((nodes[rows] ^ nodes[rows + offset]).view(np.uint64))
                <= distance
            ]
            yield nodes[matched_rows], nodes[matched_rows + offset]


def _buckets(
    nodes_df: DataFrame, make_keys: KeyGenerator, tile_rows: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's blocking keys, and the hot keys with `parts`, their number of `tile_rows`-row splits.

    Bucket sizes are estimated from a sample. This only affects where a pair is compared, so no pairs are missed.
    """
    emit_keys = partial(_emit_blocking_keys, make_keys)
    schema = "key long, node long"
    sample_stride = max(1, tile_rows // _WITNESSES_PER_TILE)
    sampled_keys_df = nodes_df.filter(
        pmod(xxhash64("node", lit(1)), lit(sample_stride)) == 0
    ).mapInArrow(emit_keys, schema)
    bucket_sizes_df = sampled_keys_df.groupBy("key").agg(
        ceil(count("*") * sample_stride / tile_rows).alias("parts")
    )
    # Each fingerprint expands to about 50 keys, so set the partition count to stop Spark coalescing the small input.
    repartitioned_df = nodes_df.repartition(
        int(nodes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node"
    )
    return repartitioned_df.mapInArrow(emit_keys, schema), stage(
        bucket_sizes_df.filter("parts > 1")
    )


def _build_edges(
    nodes_df: DataFrame, distance: int, tile_rows: int, stage: Stage
) -> DataFrame:
    keys_df, hot_keys_df = _buckets(
        nodes_df, partial(golay.fuzzy_keys, distance=distance), tile_rows, stage
    )
    tiles_df = keys_df.join(hot_keys_df, "key", "left_anti").withColumnRenamed(
        "key", "tile"
    )
    if not hot_keys_df.isEmpty():
        hot_nodes_df = stage(
            keys_df.join(hot_keys_df, "key", "left_semi").select("node").distinct()
        )
        keys_df, hot_keys_df = _buckets(
            hot_nodes_df, partial(finer_keys, distance=distance), tile_rows, stage
        )
        sized_keys_df = keys_df.join(hot_keys_df, "key", "left").fillna({"parts": 1})
        salt = pmod(xxhash64("node"), "parts")
        replicated_df = sized_keys_df.withColumn(
            "other", explode(sequence(lit(0), col("parts") - 1))
        )
        tiles_df = tiles_df.union(
            replicated_df.select(
                xxhash64("key", least(salt, "other"), greatest(salt, "other")), "node"
            )
        )
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(
        lambda batches: contract_edges(_find_close_pairs(distance, batches)),
        EDGE_SCHEMA,
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return documents with their fingerprint (`node`), and fingerprints with their component's `smallest` key."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"Shingles need a word or more, and the distance must be from 0 to {golay.MAX_DISTANCE}."
        )
    fingerprints_df = annotate(
        docs.select("doc_id", "text"),
        partial(_compute_simhash_batch, shingle_words),
        "node long",
    )
    fingerprints_df = materialise_result(
        fingerprints_df.select("doc_id", document_key().alias("doc"), "node"),
        "fingerprints",
    )
    with staging(docs.sparkSession, "simhash") as stage:
        nodes_df = stage(
            fingerprints_df.groupBy("node").agg(F.min("doc").alias("first"))
        )
        edges_df = _build_edges(nodes_df.select("node"), max_distance, tile_rows, stage)
        return fingerprints_df, materialise_result(
            with_component_min(nodes_df, edges_df, stage), "fingerprint-groups"
        )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_rows: int = 256
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (hex), `component_id` and `kept` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. `component_id` is
    the smallest id in the connected component, and `kept` flags that document. Null and empty texts have
    fingerprint 0 and are matched normally. Rows with a null id are also matched; their `component_id` is null only
    if no member has an id. Rows sharing an id are matched on their own texts, and duplicate rows get the same
    result. Other columns are ignored. Empty input returns no rows.
    """
    fingerprints_df, components_df = _group_near_duplicates(
        docs, shingle_words, max_distance, tile_rows
    )
    return fingerprints_df.join(components_df, "node").select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        least(
            col("doc_id").cast("long"), nullif(col("smallest.id"), lit(MISSING_ID))
        ).alias("component_id"),
        (col("doc") == col("smallest")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, tile_rows: int = 256
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, choosing the smallest id and preserving all columns."""
    _, components_df = _group_near_duplicates(
        docs, shingle_words, max_distance, tile_rows
    )
    key_col = temp_column_name("doc")
    row_number_col = temp_column_name("copy")
    canonical_keys_df = components_df.filter("first = smallest").select(
        col("first").alias(key_col)
    )
    # Cast to the stored key type so the window can reuse the join's partitioning and sort order.
    canonical_df = docs.withColumn(key_col, document_key().cast(KEY_TYPE)).join(
        canonical_keys_df, key_col, "left_semi"
    )
    numbered_df = canonical_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered_df.filter(col(row_number_col) == 1).drop(key_col, row_number_col)
