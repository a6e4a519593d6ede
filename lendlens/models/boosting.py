"""Gradient-boosted trees for default prediction, trained on histograms aggregated by Spark.

Spark ML's booster cannot route missing values, limit leaves, regularise leaf values or stop early
on ROC-AUC, and it runs a job for every level of every tree. Here one job grows several trees by
one level each, so a round costs about one scan. As a result, a tree's splits are chosen while the
preceding few trees are still incomplete; its leaf values are fitted once all of those are final.
With `overlap=1`, trees are grown sequentially.
"""

import heapq
import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target

from lendlens.columns import FIT, VALIDATION
from lendlens.models.binned_rows import BinnedRows
from lendlens.models.bins import MAX_BINS
from lendlens.models.fitted import BoostedModel
from lendlens.models.histograms import SUM_CODEC, ScanRequest, tally
from lendlens.models.training_set import TrainingSet
from lendlens.models.trees import Node, Tree
from lendlens.models.validation_curve import ValidationEvaluator
from lendlens.operators.sampling import ClassSizes, balanced_weights, ratio_weights
from lendlens.policy import SEED

MIN_GAIN = 1e-6
# Each task on a partition must route its rows through the unfinished trees, so more than a few groups is wasteful.
MAX_PARALLEL_GROUPS = 4


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters, with production defaults. `min_child_weight` is the minimum Hessian sum per leaf."""

    max_rounds: int = 500
    patience: int = 50
    learning_rate: float = 0.05
    max_depth: int = 6
    max_leaves: int = 64
    min_child_weight: float = 50.0
    min_leaf_rows: int = 0
    row_share: float = 0.8
    feature_share: float = 0.8
    max_bins: int = MAX_BINS
    l1: float = 0.0
    l2: float = 1.0
    class_weights: Callable[[ClassSizes], tuple[float, float]] = ratio_weights
    overlap: int = 16
    seed: int = SEED


DEPTHWISE_SETTINGS = BoostingSettings()
LEAFWISE_SETTINGS = BoostingSettings(
    max_rounds=1000,
    learning_rate=0.03,
    max_depth=62,
    max_leaves=63,
    min_child_weight=0.001,
    min_leaf_rows=100,
    row_share=1.0,
    l1=0.1,
    l2=0.1,
    class_weights=balanced_weights,
)


def _soft_threshold(gradient: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    return (
        gradient - gradient.clip(-settings.l1, settings.l1) if settings.l1 else gradient
    )


def _leaf_gain(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Return twice the loss reduction from the optimal leaf value, given gradient and Hessian sums."""
    return np.square(_soft_threshold(sums[0], settings)) / (sums[1] + settings.l2)


def _newton_step(sums: np.ndarray, settings: BoostingSettings) -> np.ndarray:
    """Return the damped Newton step for the given gradient and Hessian sums."""
    return (
        -settings.learning_rate
        * _soft_threshold(sums[0], settings)
        / (sums[1] + settings.l2)
    )


def _meets_leaf_minimums(
    sums: np.ndarray, num_leaves: int, settings: BoostingSettings
) -> np.ndarray:
    """Check whether the sums meet the minimum child weight and row count for `num_leaves` leaves."""
    has_min_weight = sums[1] >= num_leaves * settings.min_child_weight
    return (
        has_min_weight & (sums[2] >= num_leaves * settings.min_leaf_rows)
        if settings.min_leaf_rows
        else has_min_weight
    )


class _Split(NamedTuple):
    """A node's best split condition and the sums for its left and right children."""

    test: Node
    sides: tuple[np.ndarray, np.ndarray]


def _find_best_splits(
    request: ScanRequest, histograms: np.ndarray, settings: BoostingSettings
) -> list[_Split | None]:
    """Return each open node's best split, trying missing values on both sides, or None if none exceeds `MIN_GAIN`."""
    widths = request.widths
    offsets = np.cumsum(widths) - widths
    cell_feature = np.repeat(np.arange(len(widths)), widths)
    # There is no split threshold after a feature's last bin, as the right child would be empty.
    has_threshold = np.append(np.diff(cell_feature) == 0, False)

    def find_best_split(histogram: np.ndarray) -> _Split | None:
        total = histogram[:, : widths[0]].sum(axis=1, keepdims=True)
        missing = histogram.take(offsets, axis=1)
        has_missing = missing.any(axis=0)
        # Skip empty bins, which repeat the previous bin's split. Each feature's bins sum to the node total,
        # so subtracting it once per preceding feature gives per-feature cumulative sums.
        cells = np.flatnonzero(histogram.any(axis=0))
        features = cell_feature.take(cells)
        with_missing = histogram.take(cells, axis=1).cumsum(axis=1) - total * features
        nullable_idx = np.flatnonzero(has_missing.take(features))
        left = np.hstack(
            [
                with_missing,
                with_missing.take(nullable_idx, axis=1)
                - missing.take(features.take(nullable_idx), axis=1),
            ]
        )
        cells = np.append(cells, cells.take(nullable_idx))
        valid_idx = np.flatnonzero(
            has_threshold.take(cells)
            & _meets_leaf_minimums(left, 1, settings)
            & _meets_leaf_minimums(total - left, 1, settings)
        )
        left = left.take(valid_idx, axis=1)
        gains = (
            _leaf_gain(left, settings)
            + _leaf_gain(total - left, settings)
            - _leaf_gain(total, settings)
        )
        if not gains.max(initial=0) > MIN_GAIN:
            return None
        best = gains.argmax()
        cell = cells[valid_idx[best]]
        child_sums = (left[:, best], total[:, 0] - left[:, best])
        missing_left = (
            valid_idx[best] < len(features)
            if has_missing[cell_feature[cell]]
            else child_sums[0][1] > child_sums[1][1]
        )
        threshold = float(cell - offsets[cell_feature[cell]] + 1)
        return _Split(
            Node(
                int(request.features[cell_feature[cell]]),
                threshold,
                bool(missing_left),
                gain=float(gains[best]),
            ),
            child_sums,
        )

    return [find_best_split(histogram) for histogram in histograms.swapaxes(0, 1)]


def _finalise_request(
    questions: Sequence[ScanRequest],
    settings: BoostingSettings,
    number: int,
    sums: np.ndarray,
) -> list[_Split | None] | np.ndarray:
    return (
        _find_best_splits(questions[number], sums, settings)
        if questions[number].open_nodes
        else sums
    )


@dataclass
class _Bud:
    """A node in an unfinished tree. It stays open until a scan has determined its best split, if any."""

    depth: int
    is_open: bool
    value: float = 0.0
    split: Node | None = None
    children: Sequence["_Bud"] = ()


class _TreeBuilder:
    """Builds one tree on its own sample of rows and features. `question` holds the request for the next scan."""

    def __init__(self, round_idx: int, widths: np.ndarray, settings: BoostingSettings):
        rng = np.random.default_rng([settings.seed, round_idx])
        row_seed = rng.integers(2**64, dtype=np.uint64) | np.uint64(1)
        features = np.sort(
            rng.permutation(len(widths))[
                : math.ceil(settings.feature_share * len(widths))
            ]
        )
        self._settings = settings
        self._buds = [_Bud(depth=0, is_open=True)]
        self.question = ScanRequest(
            Tree.of([Node()]),
            [0],
            features,
            widths[features],
            settings.row_share,
            row_seed,
            settings.min_leaf_rows > 0,
        )

    def learn(self, splits: Sequence[_Split | None]) -> None:
        """Record the best split for each open node and prepare the next scan request."""
        settings = self._settings
        for node_id, split in zip(self.question.open_nodes, splits, strict=True):
            node = self._buds[node_id]
            node.is_open = False
            if split:
                can_grow = node.depth + 1 < settings.max_depth
                node.split = split.test
                node.children = [
                    _Bud(
                        node.depth + 1,
                        can_grow and _meets_leaf_minimums(sums, 2, settings),
                        _newton_step(sums, settings),
                    )
                    for sums in split.sides
                ]
        self._choose_splits()

    def _choose_splits(self) -> None:
        """Apply known splits best-first up to `max_leaves`. A split found later may displace an earlier one."""
        self._buds, nodes = self._buds[:1], [Node()]
        heap = [(0.0, 0)] if self._buds[0].split else []
        while heap and len(nodes) < 2 * self._settings.max_leaves - 1:
            _, node_id = heapq.heappop(heap)
            nodes[node_id] = self._buds[node_id].split._replace(right=len(nodes) + 1)
            for child in self._buds[node_id].children:
                if child.split:
                    heapq.heappush(heap, (-child.split.gain, len(nodes)))
                self._buds.append(child)
                nodes.append(Node(value=child.value))
        open_nodes = [
            node_id for node_id, node in enumerate(self._buds) if node.is_open
        ]
        self.question = replace(
            self.question, tree=Tree.of(nodes), open_nodes=open_nodes
        )

    def finish(self, leaf_totals: np.ndarray) -> Tree:
        """Return the tree with its final leaf values and each node's cover (total training weight)."""
        tree = self.question.tree
        cover = leaf_totals[2].copy()
        for node in tree.inner[::-1]:
            cover[node] = cover[tree.right[node] - 1] + cover[tree.right[node]]
        return replace(
            tree, cover=cover, value=_newton_step(leaf_totals, self._settings)
        )


def grow_trees(
    training: TrainingSet,
    settings: BoostingSettings,
    max_teams: int = MAX_PARALLEL_GROUPS,
) -> Iterator[Tree]:
    """Yield `max_rounds` trees for the fit split, in order. Class weights are balanced, so log-odds start at 0."""
    bins = training.bins(settings.max_bins)
    weights = np.array(settings.class_weights(training.sizes[FIT]))
    pending = (
        _TreeBuilder(round_idx, bins.widths, settings)
        for round_idx in range(settings.max_rounds)
    )
    active = deque(islice(pending, 1))
    with closing(
        BinnedRows(training.blocks(settings.max_bins), training.count(FIT), max_teams)
    ) as rows:
        while active:
            requests = [builder.question for builder in active]
            steps = partial(tally, requests, weights), partial(
                _finalise_request, requests, settings
            )
            results = rows.scan(len(requests), *steps, SUM_CODEC)
            for idx, (builder, result) in enumerate(
                zip(list(active), results, strict=True)
            ):
                if builder.question.open_nodes:
                    builder.learn(result)
                elif idx == 0:
                    tree = active.popleft().finish(result)
                    rows.add_tree(tree)
                    yield bins.unbinned(tree)
            if len(active) < settings.overlap:
                active.extend(islice(pending, 1))


def train_boosted(training: TrainingSet, settings: BoostingSettings) -> BoostedModel:
    """Train until validation ROC-AUC has not improved for `patience` rounds, and return the best round's model.

    Early stopping cannot trigger until `patience` rounds after the current best, so validation is deferred until then
    and evaluates all new rounds in one batch. Trees grown during evaluation are used only if training continues.
    """
    trees: list[Tree] = []
    auc_history: list[float] = []
    evaluator = ValidationEvaluator(training.validation, training.count(VALIDATION))
    best_round = 1
    evaluate = inheritable_thread_target(training.spark)(evaluator.auc_after_each)
    with closing(evaluator), closing(
        grow_trees(training, settings)
    ) as tree_iter, ThreadPoolExecutor(1) as pool:
        while len(auc_history) < (
            stop_round := min(best_round + settings.patience, settings.max_rounds)
        ):
            trees += islice(tree_iter, max(0, stop_round - len(trees)))
            future = pool.submit(evaluate, trees[len(auc_history) : stop_round])
            while not future.done() and (tree := next(tree_iter, None)):
                trees.append(tree)
            auc_history += future.result()
            best_round = auc_history.index(max(auc_history)) + 1
    return BoostedModel(trees[:best_round], auc_history)
