"""Per-task aggregation of gradients and Hessians by node, feature and bin for gradient boosting."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

from lendlens.models.binned_rows import Block
from lendlens.models.bundles import Bundle, BundledRows, encode_bundles, choose_bundles
from lendlens.models.narrow_sums import SumCodec
from lendlens.models.trees import Tree

# Multiples of this step sum without rounding error, so trees don't depend on how rows are partitioned.
_QUANTISATION_STEP = 2.0**-20
SUM_CODEC = SumCodec(_QUANTISATION_STEP, np.int32)
_EXACT_SUM_LIMIT = 2.0**53 * _QUANTISATION_STEP
_MIN_UNIT = 2.0**16
# Filtering before aggregation is only worthwhile if at most this fraction of the rows remains.
_ROW_SELECTION_THRESHOLD = 0.65
# Sized so that a chunk's statistics stay in the per-core CPU cache while each feature is aggregated.
ROWS_PER_PIECE = 45_000


@dataclass(frozen=True)
class ScanRequest:
    """A request for the histograms of an unfinished tree's open nodes, or for its leaf totals if none are open."""

    tree: Tree
    open_nodes: Sequence[int]
    features: np.ndarray
    widths: np.ndarray
    row_share: float
    row_draw: np.uint64
    count_rows: bool


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.rint(values * (1 / _QUANTISATION_STEP)) * _QUANTISATION_STEP


def _compute_derivatives(
    block: Block, rows: np.ndarray | slice, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantised gradient and Hessian of the weighted log loss for the selected rows."""
    target = block.target[rows]
    probability = 1 / (1 + np.exp(-block.margin[rows]))
    weight = weights.take(target, mode="clip")
    return _quantise(weight * (probability - target)), _quantise(
        weight * probability * (1 - probability)
    )


def _unit(hessian_sum: float) -> float:
    return max(_MIN_UNIT, 2.0 ** math.ceil(math.log2(hessian_sum + 1)))


def _split_for_exact_sums(block: Block, weights: np.ndarray) -> Iterator[Block]:
    """Split a block recursively until its packed row counts sum exactly, however large the row weights are."""
    num_rows = len(block.target)
    if (
        num_rows <= 1
        or (num_rows + 1) * _unit(weights.take(block.target).sum() / 4 + 1)
        <= _EXACT_SUM_LIMIT
    ):
        yield block
    else:
        for half in (slice(num_rows // 2), slice(num_rows // 2, num_rows)):
            yield from _split_for_exact_sums(block.part(half), weights)


class _Histograms:
    """Accumulates one request's histograms over the sampled rows.

    Sums are indexed by (cell, open node), where the cells are the feature bins followed by the bundle codes.

    Gradient, Hessian and row count are packed into one complex number so that a single scatter-add updates all three.
    When rows are counted, each adds a unit larger than its node's Hessian sum to the imaginary part. Whole units are
    flushed to the row counts before precision is lost.
    """

    def __init__(
        self, request: ScanRequest, weights: np.ndarray, bundles: Sequence[Bundle]
    ):
        self._question = request
        self._weights = weights
        self._bundles = bundles
        widths = [*request.widths, *(bundle.width for bundle in bundles)]
        num_nodes = len(request.open_nodes)
        *offsets, num_cells = np.cumsum([0, *widths]).tolist()
        spans = list(map(slice, offsets, [*offsets[1:], num_cells]))
        self._spans = dict(zip(request.features.tolist(), spans, strict=False))
        self._bundle_spans = spans[len(request.features) :]
        self._alone = sorted(
            self._spans.keys()
            - {feature for bundle in bundles for feature in bundle.heads}
        )
        self._slots = np.full(
            len(request.tree.right),
            num_nodes,
            np.min_scalar_type(max(widths) * num_nodes),
        )
        self._slots[request.open_nodes] = np.arange(num_nodes)
        self._pending = np.zeros((num_cells, num_nodes), complex)
        pass_spans = [*map(self._spans.get, self._alone), *self._bundle_spans]
        self._passes = [self._pending[span].ravel() for span in pass_spans]
        self._tails = {
            feature: self._pending[span].ravel()
            for feature, span in self._spans.items()
            if feature not in self._alone
        }
        self._sums = None
        self._unit = _MIN_UNIT * request.count_rows

    def add(self, chunk: Block, node_ids: np.ndarray, encoded: BundledRows) -> None:
        """Accumulate a chunk of rows, given their node assignments and their bundle codes and tails."""
        # Indices are always in range; 'clip' is only used to skip the bounds check, which costs as much as the copy.
        row_slots = self._slots.take(node_ids, mode="clip")
        num_nodes = self._slots.dtype.type(self._pending.shape[1])
        mask = chunk.draws(self._question.row_draw, self._question.row_share) & (
            row_slots < num_nodes
        )
        columns = [*(chunk.bins[feature] for feature in self._alone), *encoded.codes]
        # Masked-out rows add zero to the first node.
        row_slots *= mask
        if is_filtered := np.count_nonzero(mask) <= _ROW_SELECTION_THRESHOLD * len(
            node_ids
        ):
            rows, stats = np.flatnonzero(mask), np.empty(len(node_ids), complex)
            stats[rows] = updates = self._figures(
                *_compute_derivatives(chunk, rows, self._weights), True
            )
            columns, slots = (
                column.take(rows, mode="clip") for column in columns
            ), row_slots.take(rows)
        else:
            stats = updates = self._figures(
                *_compute_derivatives(chunk, slice(None), self._weights),
                mask.astype(float),
            )
            slots = row_slots
        for sums, column in zip(self._passes, columns, strict=True):
            np.add.at(
                sums,
                (column * num_nodes + slots if num_nodes > 1 else column).astype(
                    np.intp
                ),
                updates,
            )
        for feature in self._tails.keys() & encoded.tails.keys():
            rows, bins = encoded.tails[feature]
            if is_filtered:
                (selected_idx,) = mask.take(rows, mode="clip").nonzero()
                rows, bins = rows.take(selected_idx), bins.take(selected_idx)
            cells = (bins * num_nodes + row_slots.take(rows, mode="clip")).astype(
                np.intp
            )
            np.add.at(self._tails[feature], cells, stats.take(rows, mode="clip"))

    def totals(self) -> np.ndarray:
        """Return the final sums, indexed by (statistic, open node, bin)."""
        sums = self._settled()
        for bundle, span in zip(self._bundles, self._bundle_spans, strict=True):
            for feature in bundle.heads.keys() & self._spans.keys():
                feature_sums = sums[:, self._spans[feature]]
                feature_sums[:, 0] = -feature_sums.sum(axis=1)
                feature_sums[:, : bundle.heads[feature]] += (
                    bundle.memberships[feature].T @ sums[:, span]
                )
        return np.ascontiguousarray(
            sums[:, : self._question.widths.sum()].swapaxes(1, 2)
        )

    def _figures(
        self, gradient: np.ndarray, hessian: np.ndarray, mask: np.ndarray | bool
    ) -> np.ndarray:
        if self._question.count_rows:
            # Each pass includes every pending row once, and a node's total is an upper bound for its cells.
            node_totals = (
                self._passes[0].reshape(-1, self._pending.shape[1]).sum(axis=0).imag
            )
            max_rows, max_hessian = (
                values.max() for values in np.divmod(node_totals, self._unit)
            )
            would_overflow = max_hessian + hessian.sum() >= self._unit
            if (
                would_overflow
                or (max_rows + len(hessian) + 1) * self._unit > _EXACT_SUM_LIMIT
            ):
                self._sums, self._unit = self._settled(), _unit(hessian.sum())
                self._pending.fill(0)
        stats = np.empty(len(gradient), complex)
        np.multiply(gradient, mask, out=stats.real)
        np.multiply(hessian + self._unit, mask, out=stats.imag)
        return stats

    def _settled(self) -> np.ndarray:
        """Return all sums so far, unpacked and indexed by (statistic, cell, open node)."""
        sums = np.empty((2 + self._question.count_rows, *self._pending.shape))
        sums[0], sums[1] = self._pending.real, self._pending.imag
        if self._question.count_rows:
            np.floor(np.multiply(sums[1], 1 / self._unit, out=sums[2]), out=sums[2])
            sums[1] -= sums[2] * self._unit
        return sums if self._sums is None else np.add(sums, self._sums, out=sums)


class _LeafTotals:
    """Accumulates each node's gradient and Hessian over the sampled rows, and its weight over all rows."""

    def __init__(self, request: ScanRequest, weights: np.ndarray):
        self._question = request
        self._weights = weights
        self._sums = np.zeros((3, len(request.tree.right)))

    def add(self, chunk: Block, node_ids: np.ndarray, _: BundledRows) -> None:
        """Accumulate a chunk of rows, given their node assignments."""
        is_sampled = chunk.draws(self._question.row_draw, self._question.row_share)
        stats = [
            is_sampled * stat
            for stat in _compute_derivatives(chunk, slice(None), self._weights)
        ]
        for sums, stat in zip(
            self._sums,
            [*stats, _quantise(self._weights).take(chunk.target)],
            strict=True,
        ):
            np.add.at(sums, node_ids, stat)

    def totals(self) -> np.ndarray:
        """Return the final sums, indexed by (statistic, node)."""
        return self._sums


def tally(
    questions: Sequence[ScanRequest],
    weights: np.ndarray,
    blocks: Iterator[Block],
    numbers: range,
) -> Iterator[tuple[int, np.ndarray]]:
    """Aggregate the blocks for the scan requests whose indices are in `numbers`.

    Each tree's margins include the current predictions of the trees before it.

    Histograms are indexed by (statistic, open node, bin) and hold gradient, Hessian and, if requested, row count.
    Leaf totals are indexed by (statistic, node) and hold gradient, Hessian and weight.
    """
    aggregators: dict[int, _Histograms | _LeafTotals] = {}
    bundles = None
    for block in (
        part
        for input_block in blocks
        for part in _split_for_exact_sums(input_block, weights)
    ):
        if bundles is None:
            bundles = choose_bundles(block.bins)
            for idx in numbers:
                req = questions[idx]
                aggregators[idx] = (
                    _Histograms(req, weights, bundles)
                    if req.open_nodes
                    else _LeafTotals(req, weights)
                )
        # Chunks are views of this copy, so margin updates carry over from one tree to the next.
        block = replace(block, margin=block.margin.copy())
        spans = [
            slice(start, start + ROWS_PER_PIECE)
            for start in range(0, len(block.target), ROWS_PER_PIECE)
        ]
        chunks = [
            (span, block.part(span), encode_bundles(bundles, block.bins[:, span]))
            for span in spans
        ]
        for idx, request in enumerate(questions[: max(numbers, default=-1) + 1]):
            leaves = block.route(request.tree)
            for span, chunk, encoded in chunks:
                node_ids = leaves[span].astype(np.intp)
                if idx in aggregators:
                    aggregators[idx].add(chunk, node_ids, encoded)
                np.add(
                    chunk.margin,
                    request.tree.value.take(node_ids, mode="clip"),
                    out=chunk.margin,
                )
    for idx in list(aggregators):
        yield idx, aggregators.pop(idx).totals()
