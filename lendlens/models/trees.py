"""Decision trees stored as flat arrays, with vectorised prediction over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Up to this many nodes, evaluating every split on ranked values is cheaper than following each row's path.
_MAX_RANKED_NODES = 256
# Approximate cost of ranking one feature's values, in tree traversal steps.
_STEPS_PER_RANKING = 8


class Node(NamedTuple):
    """A tree node. Leaves use the defaults for the split fields; inner nodes have no value."""

    feature: int = 0
    threshold: float = -np.inf
    missing_left: bool = False
    right: int | None = None
    cover: float = 0.0
    value: float = 0.0
    gain: float = 0.0


@dataclass(frozen=True)
class Tree:
    """A tree stored as arrays indexed by node: the root is 0, parents precede children, and left is `right - 1`.

    Values below the threshold go left. A leaf is its own right child and never routes left, so
    all rows can advance `depth` steps together without checking whether they have reached a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: Iterable[Node]) -> "Tree":
        """Build a tree from nodes given in index order."""
        resolved_nodes, depths = [], {0: 0}
        for index, node in enumerate(nodes):
            if node.right is not None:
                depths[node.right - 1] = depths[node.right] = depths[index] + 1
            resolved_nodes.append(
                node._replace(right=index) if node.right is None else node
            )
        return cls(
            *map(np.array, zip(*resolved_nodes, strict=True)),
            depth=max(depths.values())
        )

    @property
    def inner(self) -> np.ndarray:
        """The indices of the inner (split) nodes."""
        return np.flatnonzero(self.right != np.arange(len(self.right)))

    def with_splits(
        self,
        leaves: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        gains: np.ndarray,
        covers: np.ndarray,
        values: np.ndarray,
    ) -> "Tree":
        """Return a copy with the given deepest leaves split. `covers` and `values` are per child, two per split."""
        children = len(self.right) + np.arange(2 * len(leaves))
        new_tree = Tree(
            feature=np.append(self.feature, np.zeros_like(children)),
            threshold=np.append(self.threshold, np.full(len(children), -np.inf)),
            missing_left=np.append(self.missing_left, np.zeros(len(children), bool)),
            right=np.append(self.right, children),
            cover=np.append(self.cover, covers),
            value=np.append(self.value, values),
            gain=np.append(self.gain, np.zeros(len(children))),
            depth=self.depth + bool(len(leaves)),
        )
        new_tree.feature[leaves], new_tree.threshold[leaves], new_tree.gain[leaves] = (
            features,
            thresholds,
            gains,
        )
        new_tree.right[leaves], new_tree.value[leaves] = children[1::2], 0.0
        return new_tree

    def route(self, grid: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of a grid from `build_routing_grid`."""
        _, num_features, num_rows = grid.shape
        flat_grid = grid.ravel()
        row_indices = np.arange(num_rows)
        offsets = (self.missing_left * num_features + self.feature) * num_rows
        node = np.zeros(num_rows, np.intp)
        for _ in range(self.depth):
            node = self.right.take(node) - (
                flat_grid.take(offsets.take(node) + row_indices)
                < self.threshold.take(node)
            )
        return node

    def leaves_for(self, goes_left: Callable[[int], np.ndarray]) -> np.ndarray:
        """Return the leaf index for each row, computed bottom-up from all rows' outcomes at each split."""
        index_type = np.min_scalar_type(len(self.right) - 1).type
        leaves = {}
        for node in self.inner[::-1].tolist():
            right_id = int(self.right[node])
            left = leaves.pop(right_id - 1, index_type(right_id - 1))
            right = leaves.pop(right_id, index_type(right_id))
            leaves[node] = right - goes_left(node).view(np.uint8) * (right - left)
        return leaves[0]

    def predict(self, grid: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(self.route(grid))


def to_feature_matrix(values: pa.Array) -> np.ndarray:
    """Convert equal-length Arrow lists to a (feature, row) matrix, with NaN for null."""
    flat_values = values.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat_values.reshape(len(values), -1).T)


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a (feature, row) matrix to one Arrow list per row; the inverse of `to_feature_matrix`."""
    list_size, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )


def build_routing_grid(matrix: np.ndarray) -> np.ndarray:
    """Stack two copies of the matrix: missing values route right in the first and left in the second."""
    return np.stack([matrix, np.where(np.isnan(matrix), -np.inf, matrix)])


class _RankedGrid:
    """A routing grid that stores each value's rank among the trees' thresholds, which usually fits in one byte."""

    def __init__(self, trees: Sequence[Tree], grid: np.ndarray):
        features = np.concatenate([tree.feature[tree.inner] for tree in trees])
        thresholds = np.concatenate(
            [self._thresholds(tree)[tree.inner] for tree in trees]
        )
        self._ranks, self._places = {}, {}
        for feature in np.unique(features).tolist():
            edges, values = np.unique(thresholds[features == feature]), grid[0, feature]
            rank_type = np.min_scalar_type(len(edges)).type
            ranks, min_rank = (
                rank_type(edges.searchsorted(x, "right")) for x in (values, -np.inf)
            )
            self._ranks[feature] = ranks, np.where(np.isnan(values), min_rank, ranks)
            self._places[feature] = dict(
                zip(edges.tolist(), np.arange(len(edges), dtype=rank_type), strict=True)
            )

    @staticmethod
    def _thresholds(tree: Tree) -> np.ndarray:
        # Replace NaN with -inf: no value compares less than NaN, even though it sorts last.
        return np.fmax(tree.threshold, -np.inf)

    def predict(self, tree: Tree) -> np.ndarray:
        """Return the leaf value for each row. `tree` must be one of the trees used to build this grid."""
        split_fields = [
            field.tolist()
            for field in (tree.feature, self._thresholds(tree), tree.missing_left)
        ]

        def goes_left(node: int) -> np.ndarray:
            feature, threshold, missing_left = [field[node] for field in split_fields]
            return (
                self._ranks[feature][missing_left] <= self._places[feature][threshold]
            )

        return tree.value.take(tree.leaves_for(goes_left))


def predict_leaf_values(
    trees: Sequence[Tree], grid: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's leaf value for every row. Small trees share one ranked grid when that is cheaper."""
    small_trees = {
        i: tree
        for i, tree in enumerate(trees)
        if 1 < len(tree.right) <= _MAX_RANKED_NODES
    }
    if (
        sum(tree.depth for tree in small_trees.values())
        <= _STEPS_PER_RANKING * grid.shape[1]
    ):
        return (tree.predict(grid) for tree in trees)
    ranked_grid = _RankedGrid(list(small_trees.values()), grid)
    return (
        ranked_grid.predict(tree) if i in small_trees else tree.predict(grid)
        for i, tree in enumerate(trees)
    )


def sum_leaf_values(trees: Iterable[Tree], grid: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    return sum(predict_leaf_values(list(trees), grid), np.zeros(grid.shape[-1]))
