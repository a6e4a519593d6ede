"""Compute exact Shapley values of an additive tree ensemble for a batch of rows.

A feature outside the coalition weights both branches of a split by their cover (Lundberg et al.,
2020). Each leaf then defines a cooperative game over the features on its path, and the Shapley sum
over their subsets equals the integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from lendlens.models.trees import Tree

# Adjacent leaves that depend on at most this many splits are evaluated together, for every combination of outcomes.
MAX_GROUP_TESTS = 10
_MAX_DEEP_LEAVES = 64

# Maps each feature on a path to its cover fraction and a mask of the rows that satisfy its split conditions.
_Path = dict[int, tuple[float, np.ndarray]]
# Node indices from the root to a leaf.
_NodePath = tuple[int, ...]


def _group_leaves(tree: Tree) -> Iterator[tuple[list[int], list[_NodePath]]]:
    """Group adjacent leaves and yield each group's split nodes and root-to-leaf paths."""
    stack, split_nodes, paths = [(0,)], set(), []
    while stack:
        path = stack.pop()
        if (right := int(tree.right[path[-1]])) != path[-1]:
            stack += [(*path, right - 1), (*path, right)]
            continue
        # Keep leaves that individually exceed the split limit in one group, so they reuse common path prefixes.
        extend_group = (
            min(len(split_nodes), len(path) - 1) > MAX_GROUP_TESTS
            and len(paths) < _MAX_DEEP_LEAVES
        )
        if (
            paths
            and len(split_nodes.union(path[:-1])) > MAX_GROUP_TESTS
            and not extend_group
        ):
            yield sorted(split_nodes), paths
            split_nodes, paths = set(), []
        split_nodes.update(path[:-1])
        paths.append(path)
    yield sorted(split_nodes), paths


def _iter_leaf_paths(
    tree: Tree, ways: Sequence[_NodePath], goes_left: Mapping[int, np.ndarray]
) -> Iterator[tuple[float, _Path]]:
    paths: dict[int, _Path] = {0: {}}
    for node_path in ways:
        for node, child in pairwise(node_path):
            if child not in paths:
                right = tree.right[node]
                feature = tree.feature[node]
                fraction, path_mask = paths[node].get(feature, (1.0, True))
                fraction /= tree.cover[right - 1] + tree.cover[right]
                branch_mask = ~goes_left[node] if child == right else goes_left[node]
                paths[child] = paths[node] | {
                    feature: (fraction * tree.cover[child], path_mask & branch_mask)
                }
        yield tree.value[node_path[-1]], paths.pop(node_path[-1])


@cache
def _compute_quadrature(players: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss((players + 1) // 2)
    return (points[:, None, None] + 1) / 2, weights[:, None, None] / 2


def _compute_leaf_contributions(
    cover_fractions: np.ndarray, path_masks: np.ndarray
) -> np.ndarray:
    """Compute each feature's contribution to a leaf of value 1, given path masks of shape (feature, case)."""
    points, weights = _compute_quadrature(len(cover_fractions))
    factors = cover_fractions * (1 - points) + path_masks * points
    return (path_masks - cover_fractions) * (
        weights * factors.prod(axis=1, keepdims=True) / factors
    ).sum(axis=0)


def compute_expected_value(trees: Iterable[Tree]) -> float:
    """Compute the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
    total = 0.0
    for tree in trees:
        node_means = tree.value.copy()
        for node in tree.inner[::-1]:
            children = slice(tree.right[node] - 1, tree.right[node] + 1)
            node_means[node] = (
                node_means[children] @ tree.cover[children] / tree.cover[children].sum()
            )
        total += float(node_means[0])
    return total


@cache
def _enumerate_combinations(flags: int) -> np.ndarray:
    """Return all combinations of `flags` booleans as a (flag, case) matrix, in `_encode_combinations` order."""
    return (np.arange(2**flags) & _get_bit_weights(flags)).astype(bool)


@cache
def _get_bit_weights(flags: int) -> np.ndarray:
    return (2 ** np.arange(flags)[:, None]).astype(np.min_scalar_type(2**flags - 1))


def _encode_combinations(flags: Sequence[np.ndarray]) -> np.ndarray:
    return np.bitwise_or.reduce(
        np.array(flags).view(np.uint8) * _get_bit_weights(len(flags))
    ).astype(np.intp)


def _parts(
    tree: Tree, ways: Sequence[_NodePath], goes_left: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum each feature's contributions over the root-to-leaf paths in `ways`, given each case's split outcomes."""
    totals = {}
    for leaf_value, path in _iter_leaf_paths(tree, ways, goes_left):
        fractions = np.array([[fraction] for fraction, _ in path.values()])
        masks = [mask for _, mask in path.values()]
        if 2 ** len(path) < len(masks[0]):
            # Cases differ only in which split conditions they satisfy, so compute each combination once.
            lookup_table = leaf_value * _compute_leaf_contributions(
                fractions, _enumerate_combinations(len(path))
            )
            contributions = lookup_table.take(
                _encode_combinations(masks), axis=1, mode="clip"
            )
        else:
            contributions = leaf_value * _compute_leaf_contributions(
                fractions, np.array(masks)
            )
        for feature, contrib in zip(path, contributions, strict=True):
            totals[feature] = (
                np.add(totals[feature], contrib, out=totals[feature])
                if feature in totals
                else contrib
            )
    return totals


def compute_shapley_values(trees: Iterable[Tree], grid: np.ndarray) -> np.ndarray:
    """Compute a (feature, row) matrix of Shapley values for the rows of a routing grid."""
    _, num_features, num_rows = grid.shape
    contributions = np.zeros((num_features, num_rows))
    for tree, split_nodes, paths in (
        (tree, *group) for tree in trees if tree.depth for group in _group_leaves(tree)
    ):
        outcomes = [
            grid[int(tree.missing_left[node]), tree.feature[node]]
            < tree.threshold[node]
            for node in split_nodes
        ]
        outcome_codes = None
        if len(split_nodes) <= MAX_GROUP_TESTS and 2 ** len(split_nodes) < num_rows:
            outcome_codes = _encode_combinations(outcomes)
            outcomes = _enumerate_combinations(len(split_nodes))
        for feature, contrib in _parts(
            tree, paths, dict(zip(split_nodes, outcomes, strict=True))
        ).items():
            contributions[feature] += (
                contrib
                if outcome_codes is None
                else contrib.take(outcome_codes, mode="clip")
            )
    return contributions
