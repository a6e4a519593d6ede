"""Data layer for the tree learners: a distributed cache of binned training rows, and scans over it.

Scans never shuffle rows. Each scan sends the in-progress trees to the tasks, which aggregate statistics per node,
feature and bin. The partial sums are merged by tree, split finding runs on the reducers, and only the best splits
are collected. This is the only module that uses an RDD: hundreds of scans re-read the same NumPy blocks, and
planning a DataFrame query for each would double the cost of a short scan.
"""

import gc
import math
import pickle
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import islice
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendlens.columns import FOLD, TARGET, FEATURE_VALUES
from lendlens.models.bins import Bins
from lendlens.models.narrow_sums import SumCodec
from lendlens.models.trees import Tree, to_feature_matrix
from lendlens.operators.sampling import sampling_hash
from lendlens.session import ship_package
from lendlens.sources import storage

T = TypeVar("T")

BATCHES_PER_BLOCK = 9
# Below this row count, merging a task's partial sums costs more than scanning its rows.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 4_000_000
# Estimated cost of shuffling one extra partition's sums, expressed as a number of rows scanned.
ROWS_PER_MERGE = 600_000
# Maximum number of partial results combined in one merge.
MERGE_FAN_IN = 32
TREES_PER_REFRESH = 8
REFRESHES_PER_CHECKPOINT = 12


@dataclass(frozen=True)
class Block:
    """A columnar block of rows: sampling hashes (`lots`), folds, targets, (feature, row) bins and current log-odds."""

    lots: np.ndarray
    folds: np.ndarray
    target: np.ndarray
    bins: np.ndarray
    margin: np.ndarray

    def draws(self, multiplier: np.uint64, fraction: float) -> np.ndarray:
        """Return a tree's row subsampling mask. Its odd `multiplier` permutes the sampling hashes modulo 2**64."""
        return self.lots * multiplier <= np.uint64(int(fraction * 2**64) - 1)

    def route(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf. For byte bins and small trees, per-node evaluation is faster than `Tree.route`."""

        def goes_left(node: int) -> np.ndarray:
            bins = self.bins[tree.feature[node]]
            threshold = int(tree.threshold[node])
            # Missing values use bin 0, which wraps around to the maximum value on unsigned subtraction.
            return (
                bins < threshold
                if tree.missing_left[node]
                else bins - 1 < threshold - 1
            )

        return (
            tree.leaves_for(goes_left)
            if tree.depth
            else np.zeros(len(self.target), np.uint8)
        )

    def advanced(self, trees: Sequence[Tree]) -> "Block":
        """Return a new block with the trees' predictions added to its log-odds."""
        return replace(
            self,
            margin=sum(
                (tree.value.take(self.route(tree)) for tree in trees), self.margin
            ),
        )

    def part(self, rows: slice) -> "Block":
        """Return a view of the given row slice."""
        return Block(*(column[..., rows] for column in vars(self).values()))

    def without_fold(self, fold: int) -> "Block":
        """Return a new block excluding the rows in `fold`."""
        return Block(
            *(
                column.compress(self.folds != fold, axis=-1)
                for column in vars(self).values()
            )
        )


BlockAggregator = Callable[[Iterator[Block], range], Iterator[tuple[int, np.ndarray]]]


def _bin_batches(
    batches: Iterator[pa.RecordBatch], bins: Bins
) -> Iterator[pa.RecordBatch]:
    """Replace each row's feature values with its bin indices, packed as bytes."""
    for batch in batches:
        row_bins = np.ascontiguousarray(
            bins.assign(to_feature_matrix(batch[FEATURE_VALUES])).T
        )
        packed = pa.Array.from_buffers(
            pa.binary(row_bins[0].nbytes), len(batch), [None, pa.py_buffer(row_bins)]
        )
        yield batch.drop_columns(FEATURE_VALUES).append_column(
            "bins", packed.cast(pa.binary())
        )


def _to_block_columns(batch: pa.RecordBatch, bins: Bins) -> tuple[np.ndarray, ...]:
    hashes, folds, target, packed = batch.columns
    row_bins = np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), bins.dtype
    ).reshape(len(batch), -1)
    return (
        hashes.to_numpy().astype(np.uint64),
        folds.to_numpy().astype(np.uint16),
        target.to_numpy().astype(np.uint8),
        np.ascontiguousarray(row_bins.T),
        np.zeros(len(hashes)),
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], bins: Bins
) -> Iterator[pa.RecordBatch]:
    while group := [
        _to_block_columns(batch, bins) for batch in islice(batches, BATCHES_PER_BLOCK)
    ]:
        block = Block(
            *(np.concatenate(chunks, axis=-1) for chunks in zip(*group, strict=True))
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def build_packed_blocks(encoded: DataFrame, count: int, bins: Bins) -> RDD[Block]:
    """Bin, pack and checkpoint the `count` encoded rows, using one partition per core within the task size limits."""
    spark = encoded.sparkSession
    ship_package(spark)
    parallelism = min(spark.sparkContext.defaultParallelism, count // MIN_ROWS_PER_TASK)
    num_partitions = max(1, parallelism, math.ceil(count / MAX_ROWS_PER_TASK))
    fold = col(FOLD) if FOLD in encoded.columns else lit(0)
    df = encoded.select(
        sampling_hash("trees").alias("lot"), fold.alias(FOLD), TARGET, FEATURE_VALUES
    )
    df = df.mapInArrow(
        partial(_bin_batches, bins=bins),
        df.drop(FEATURE_VALUES).schema.add("bins", "binary"),
    )
    packed_df = df.repartition(num_partitions, "lot").mapInArrow(
        partial(_pack_partition, bins=bins), "block binary"
    )
    return storage.checkpoint_reliably(packed_df).rdd.map(
        lambda row: pickle.loads(row.block)
    )


def memoise_thread_safe(func: Callable[[int], T]) -> Callable[[int], T]:
    """Memoise `func` behind a lock so that concurrent callers share a single computation."""
    cached, lock = cache(func), threading.Lock()

    def wrapper(arg: int) -> T:
        with lock:
            return cached(arg)

    return wrapper


@cache
def _freeze_gc_once() -> None:
    """Exclude loaded modules from the garbage collection that follows each task. Runs once per Python worker.

    Traversing all their objects takes longer than a short scan.
    """
    gc.collect()
    gc.freeze()


def layout(
    count: int, stored_partitions: int, cores: int, max_teams: int
) -> tuple[int, int]:
    """Return the partition and replica counts for scanning `count` rows. Replicas (teams) each handle a subset of trees.

    Each partition shuffles a full set of sums regardless of its size, and each replica reads all rows. The combined
    cost is minimised when the partition count grows with the square root of the row count.
    """
    optimal_partitions = max(1, math.ceil(math.sqrt(cores * count / ROWS_PER_MERGE)))
    num_replicas = max(1, min(max_teams, cores // optimal_partitions))
    num_partitions = min(
        stored_partitions,
        max(2, cores // num_replicas, math.ceil(count / MAX_ROWS_PER_TASK)),
    )
    return num_partitions, max(1, min(max_teams, cores // num_partitions))


def _merged(sums: RDD, parts: int, num_tasks: int, codec: SumCodec) -> RDD:
    """Run one tree-reduce step on sums keyed by (query, part), merging adjacent parts so `parts` remain per query."""
    encoded_sums = sums.map(
        lambda entry: (
            (entry[0][0], entry[0][1] // MERGE_FAN_IN),
            codec.narrow(entry[1]),
        )
    )
    return encoded_sums.partitionBy(
        num_tasks, lambda key: key[0] * parts + key[1]
    ).mapPartitions(codec.added)


class BinnedRows:
    """One learner's cached blocks of `count` rows, with their log-odds from the trees trained so far.

    Cached log-odds are refreshed every few trees and checkpointed periodically, which bounds the recomputation
    after an executor is lost. Concurrent learners each compute a `layout` for their share of the cores and scale
    out as other learners finish. The layout does not affect results.
    """

    _learners: WeakSet["BinnedRows"] = WeakSet()

    def __init__(self, blocks: RDD[Block], count: int, max_teams: int):
        self._blocks = blocks
        self._cores = blocks.context.defaultParallelism
        self._layout_for = partial(
            layout, count, blocks.getNumPartitions(), max_teams=max_teams
        )
        self._layout: tuple[int, int] | None = None
        self._cached: list[RDD[Block]] = []
        self._trees: list[Tree] = []
        self._cached_trees = 0
        self._refreshes = 0
        self._learners.add(self)

    def add_tree(self, tree: Tree) -> None:
        """Include a finished tree's predictions in all subsequent scans."""
        self._trees.append(tree)

    def scan(
        self,
        num_queries: int,
        aggregate: BlockAggregator,
        finalise: Callable[[int, np.ndarray], T],
        codec: SumCodec,
    ) -> list[T]:
        """Run `num_queries` aggregation queries in one Spark job and return the results in query id order.

        `aggregate` computes a partition's partial sums for a range of query ids, and `finalise` converts a query's
        merged sums into its result. Both run on executors, and `codec` encodes the sums for the shuffle between them.
        """
        num_partitions, num_replicas = self._layout_for(
            math.ceil(self._cores / len(self._learners))
        )
        if (num_partitions, num_replicas) != self._layout:
            self._lay_out(num_partitions, num_replicas)
        elif len(self._trees) - self._cached_trees >= TREES_PER_REFRESH:
            self._refresh()
        new_trees = self._trees[self._cached_trees :]

        def aggregate_partition(
            index: int, blocks: Iterator[Block]
        ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            _freeze_gc_once()
            replica, partition = divmod(index, num_partitions)
            for query_id, sums in aggregate(
                (block.advanced(new_trees) for block in blocks),
                range(replica, num_queries, num_replicas),
            ):
                yield (query_id, partition), sums

        sums, parts = (
            self._cached[-1].mapPartitionsWithIndex(aggregate_partition),
            num_partitions,
        )
        while parts > 1:
            parts = math.ceil(parts / MERGE_FAN_IN)
            sums = _merged(
                sums,
                parts,
                min(num_queries * parts, num_partitions * num_replicas),
                codec,
            )
        results_rdd = sums.map(
            lambda entry: (entry[0][0], finalise(entry[0][0], entry[1]))
        )
        results = results_rdd.collectAsMap()
        # Otherwise Spark keeps every scan's shuffle files until its next garbage collection.
        results_rdd.cleanShuffleDependencies()
        self._release(keep=1)
        return [results[query_id] for query_id in range(num_queries)]

    def close(self) -> None:
        """Unpersist the cached blocks and release this learner's share of the cores."""
        self._learners.discard(self)
        self._release(keep=0)

    def _cache(self, blocks: RDD[Block], pending_trees: Sequence[Tree]) -> None:
        # Blocks are already pickled. Any other storage level would make the JVM decompress them on every scan.
        storage_level = StorageLevel.MEMORY_AND_DISK_DESER
        self._cached.append(
            blocks.map(partial(Block.advanced, trees=pending_trees)).persist(
                storage_level
            )
        )
        self._cached_trees = len(self._trees)

    def _lay_out(self, num_partitions: int, num_replicas: int) -> None:
        self._cache(
            self._blocks.context.union(
                [self._blocks.coalesce(num_partitions)] * num_replicas
            ),
            list(self._trees),
        )
        self._layout = num_partitions, num_replicas

    def _refresh(self) -> None:
        self._cache(self._cached[-1], self._trees[self._cached_trees :])
        self._refreshes += 1
        if self._refreshes % REFRESHES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
