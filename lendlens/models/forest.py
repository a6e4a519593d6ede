"""A class-balanced random forest, grown level by level from counts aggregated by Spark.

Spark ML's forest samples rows by their position in a partition, so results vary by cluster, and it counts duplicate
samples towards leaf size. Here each tree samples rows by ID, without replacement.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np

from lendlens.columns import FIT
from lendlens.errors import TrainingError
from lendlens.models.binned_rows import BinnedRows, Block
from lendlens.models.bins import MAX_BINS, MISSING_BIN
from lendlens.models.fitted import ForestModel
from lendlens.models.narrow_sums import SumCodec
from lendlens.models.node_table import MAX_NODES
from lendlens.models.training_set import TrainingSet
from lendlens.models.trees import Node, Tree
from lendlens.operators.sampling import balanced_weights
from lendlens.policy import SEED

# Each scan processes as many trees as fit in this many histogram cells, which bounds task memory.
CELLS_PER_SCAN = 1 << 25
# Different rows access different features, so a chunk's bins must fit in the per-core CPU cache.
ROWS_PER_PIECE = 10_000
_MIN_GAIN = 1e-9
_MAX_TEAMS = 4
# Per-task counts fit in 32 bits; they are upcast when merged across tasks.
_ONE_ROW = np.int32(1)
_SUM_CODEC = SumCodec(1, np.uint8)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    `row_share` defaults to the expected fraction of distinct rows in a bootstrap sample, and `features_per_split` to
    the square root of the feature count. `max_nodes` limits the forest's memory use; the same setting exists for
    loading a release.
    """

    trees: int = 300
    max_depth: int = 12
    min_leaf_rows: int = 50
    features_per_split: int | None = None
    row_share: float = 0.632
    max_bins: int = MAX_BINS
    max_nodes: int = MAX_NODES
    seed: int = SEED


@dataclass(frozen=True)
class _PartialTree:
    """An unfinished tree, its index in the forest and the leaves that can still be split."""

    number: int
    tree: Tree
    open_nodes: np.ndarray


def _pieces(block: Block) -> Iterator[Block]:
    """Split a block into chunks whose bin arrays are contiguous and padded to `ROWS_PER_PIECE` rows."""
    for start in range(0, len(block.target), ROWS_PER_PIECE):
        chunk = block.part(slice(start, start + ROWS_PER_PIECE))
        yield replace(
            chunk,
            bins=np.pad(chunk.bins, [(0, 0), (0, ROWS_PER_PIECE - len(chunk.target))]),
        )


@dataclass(frozen=True)
class _TreeGrower:
    """Builds histograms and extends partial trees on the executors. `width` is the largest bin count of any feature."""

    settings: ForestSettings
    weights: np.ndarray
    features: int
    width: int

    @property
    def tried(self) -> int:
        """The number of candidate features per split."""
        return min(
            self.features,
            self.settings.features_per_split or math.ceil(math.sqrt(self.features)),
        )

    def cells(self, partial_tree: _PartialTree) -> int:
        """Return the number of histogram cells the tree needs in one scan."""
        return 2 * len(partial_tree.open_nodes) * self.tried * self.width

    def _candidates(self, partial_tree: _PartialTree) -> np.ndarray:
        rng = np.random.default_rng(
            [self.settings.seed, partial_tree.number, partial_tree.tree.depth + 1]
        )
        return rng.random((len(partial_tree.open_nodes), self.features)).argsort(
            axis=1
        )[:, : self.tried]

    def _counter(
        self, partial_tree: _PartialTree, counts: np.ndarray
    ) -> Callable[[Block], None]:
        """Return a function that adds a chunk's sampled rows to `counts`. Chunks must come from `_pieces`."""
        row_seed = np.random.default_rng(
            [self.settings.seed, partial_tree.number]
        ).integers(2**64, dtype=np.uint64)
        tree = partial_tree.tree
        candidate_offsets = (
            np.ascontiguousarray(self._candidates(partial_tree).T) * ROWS_PER_PIECE
        )
        split_offsets = tree.feature * ROWS_PER_PIECE
        threshold = tree.threshold.clip(0).astype(np.min_scalar_type(self.width))
        node_to_slot = np.full(len(tree.right), -1)
        node_to_slot[partial_tree.open_nodes] = np.arange(len(partial_tree.open_nodes))
        # Indices are always in range; 'clip' is only used to skip the bounds check.
        take = partial(np.ndarray.take, mode="clip")

        def update_counts(chunk: Block) -> None:
            rows = np.flatnonzero(
                chunk.draws(row_seed | np.uint64(1), self.settings.row_share)
            )
            node_ids = np.zeros(1 if tree.depth else len(rows), np.intp)
            for _ in range(tree.depth):
                node_ids = take(tree.right, node_ids) - (
                    take(chunk.bins, take(split_offsets, node_ids) + rows)
                    < take(threshold, node_ids)
                )
            slots = take(node_to_slot, node_ids)
            open_idx = np.flatnonzero(slots >= 0)
            rows = take(rows, open_idx)
            slots = take(slots, open_idx)
            first_cell = (
                take(chunk.target, rows) * np.intp(candidate_offsets.shape[1]) + slots
            ) * (self.tried * self.width)
            for candidate_idx, offsets in enumerate(candidate_offsets):
                cells = first_cell + take(chunk.bins, take(offsets, slots) + rows)
                np.add.at(counts[candidate_idx * self.width :], cells, _ONE_ROW)

        return update_counts

    def tally(
        self,
        partial_trees: Sequence[_PartialTree],
        blocks: Iterator[Block],
        tree_indices: range,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Count each selected tree's sampled rows by class, open node, candidate feature and bin."""
        counts = {
            idx: np.zeros(self.cells(partial_trees[idx]), _ONE_ROW.dtype)
            for idx in tree_indices
        }
        counters = [
            self._counter(partial_trees[idx], counts[idx]) for idx in tree_indices
        ]
        for chunk in chain.from_iterable(map(_pieces, blocks)):
            for update_counts in counters:
                update_counts(chunk)
        return iter(counts.items())

    def _leaves(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and weighted default rate, given counts with class as the first axis."""
        cover = self.weights @ counts
        return cover, np.divide(
            self.weights[1] * counts[1],
            cover,
            out=np.full(cover.shape, 0.5),
            where=cover > 0,
        )

    def _allowed_splits(
        self, counts: np.ndarray, totals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cells after which a split satisfies `min_leaf_rows`, with the left and right class counts."""
        cells = np.flatnonzero(counts.any(axis=0))
        cell_counts = counts.take(cells, axis=1)
        histogram_idx = cells // self.width
        cumulative = cell_counts.cumsum(axis=1)
        starts = np.flatnonzero(np.diff(histogram_idx, prepend=-1))
        left = cumulative - (cumulative - cell_counts).take(starts, axis=1).take(
            histogram_idx, axis=1
        )
        right = totals.take(histogram_idx // self.tried, axis=1) - left
        valid_idx = np.flatnonzero(
            np.minimum(left.sum(axis=0), right.sum(axis=0))
            >= max(1, self.settings.min_leaf_rows)
        )
        return (
            cells.take(valid_idx),
            left.take(valid_idx, axis=1),
            right.take(valid_idx, axis=1),
        )

    def extend(
        self, partial_trees: Sequence[_PartialTree], tree_idx: int, counts: np.ndarray
    ) -> _PartialTree:
        """Grow a tree by one level, splitting each open node for the largest decrease in weighted Gini impurity."""
        partial_tree = partial_trees[tree_idx]
        settings = self.settings
        totals = counts.reshape(2, len(partial_tree.open_nodes), -1)[
            ..., : self.width
        ].sum(axis=-1)
        cells, left, right = self._allowed_splits(counts.reshape(2, -1), totals)
        (left_cover, left_value), (right_cover, right_value) = self._leaves(
            left
        ), self._leaves(right)
        gains = np.zeros((len(partial_tree.open_nodes), self.tried * self.width))
        gains.put(
            cells,
            left_cover
            * right_cover
            / (left_cover + right_cover)
            * (left_value - right_value) ** 2,
        )
        slots = np.flatnonzero(gains.max(axis=1) > _MIN_GAIN)
        best = gains.argmax(axis=1)[slots]
        split_idx = np.searchsorted(cells, slots * gains.shape[1] + best)
        child_counts = np.stack(
            [left[:, split_idx], right[:, split_idx]], axis=-1
        ).reshape(2, -1)

        tree = partial_tree.tree
        if not tree.depth:
            cover, value = self._leaves(totals)
            tree = replace(
                tree, cover=np.maximum(cover, self.weights.min()), value=value
            )
        features = self._candidates(partial_tree)[slots, best // self.width]
        new_tree = tree.with_splits(
            partial_tree.open_nodes[slots],
            features,
            best % self.width + 1,
            gains[slots, best],
            *self._leaves(child_counts),
        )
        splittable = (
            child_counts.sum(axis=0) >= 2 * settings.min_leaf_rows
        ) & child_counts.all(axis=0)
        splittable &= new_tree.depth < settings.max_depth
        return _PartialTree(
            partial_tree.number, new_tree, len(tree.right) + np.flatnonzero(splittable)
        )


def _impute_missing_bins(block: Block, fill_bins: np.ndarray) -> Block:
    return replace(
        block, bins=np.where(block.bins == MISSING_BIN, fill_bins, block.bins)
    )


def train_forest(training: TrainingSet, settings: ForestSettings) -> ForestModel:
    """Train a forest on the imputed fit split. The result does not depend on row order, partitioning or cluster."""
    max_leaves = min(
        2**settings.max_depth, training.count(FIT) // max(1, settings.min_leaf_rows)
    )
    if 2 * max_leaves * settings.trees > settings.max_nodes:
        raise TrainingError(
            f"These settings allow a forest of more than max_nodes, which is {settings.max_nodes:,}."
        )
    bins = training.bins(settings.max_bins)
    weights = np.array(balanced_weights(training.sizes[FIT]))
    grower = _TreeGrower(settings, weights, len(bins.starts), int(bins.widths.max()))
    impute = partial(
        _impute_missing_bins,
        fill_bins=bins.assign(np.array(training.preparation.fills)[:, None]),
    )

    partial_trees = [
        _PartialTree(idx, Tree.of([Node()]), np.array([0]))
        for idx in range(settings.trees)
    ]
    with closing(
        BinnedRows(
            training.blocks(settings.max_bins).map(impute),
            training.count(FIT),
            _MAX_TEAMS,
        )
    ) as rows:
        while active := [
            partial_tree
            for partial_tree in partial_trees
            if len(partial_tree.open_nodes)
        ]:
            batch = active[
                : max(
                    1,
                    np.searchsorted(
                        np.cumsum(list(map(grower.cells, active))), CELLS_PER_SCAN
                    ),
                )
            ]
            steps = partial(grower.tally, batch), partial(grower.extend, batch)
            for partial_tree in rows.scan(len(batch), *steps, _SUM_CODEC):
                partial_trees[partial_tree.number] = partial_tree
    return ForestModel(
        [bins.unbinned(partial_tree.tree) for partial_tree in partial_trees]
    )
