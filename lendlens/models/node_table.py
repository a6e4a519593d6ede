"""Convert trees to and from the `model_nodes` table, which has one row per node."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendlens.errors import ReleaseError
from lendlens.models.trees import Tree
from lendlens.sources.schemas import SCHEMAS

# Trees are collected and broadcast, so cap their size. 300 full trees of depth 12 use about half this limit.
MAX_NODES = 5_000_000

_SCHEMA = SCHEMAS["model_nodes"]


def read_trees(
    nodes_df: DataFrame,
    features: Sequence[str],
    models: Sequence[str],
    max_nodes: int = MAX_NODES,
) -> dict[str, list[Tree]]:
    """Read each model's trees in order, rejecting malformed binary trees and splits on unlisted features."""
    nodes = nodes_df.filter(col("model").isin(*models)).limit(max_nodes + 1).toArrow()
    if len(nodes) > max_nodes:
        raise ReleaseError(
            f"The models have more than max_nodes, which is {max_nodes:,}."
        )
    sort_keys = [("model", "ascending"), ("tree_no", "ascending")]
    nodes = nodes.append_column(
        "position", pc.index_in(nodes["feature"], pa.array(features))
    ).sort_by(sort_keys)
    node_counts = (
        nodes.group_by(["model", "tree_no"])
        .aggregate([([], "count_all")])
        .sort_by(sort_keys)
    )

    trees, offset = {model: [] for model in models}, 0
    for row in node_counts.to_pylist():
        tree_name = f"Tree {row['tree_no']} of model {row['model']}"
        trees[row["model"]].append(
            _assemble_tree(nodes.slice(offset, row["count_all"]), tree_name)
        )
        offset += row["count_all"]
    if missing_models := [model for model in models if not trees[model]]:
        raise ReleaseError(f"The release has no nodes for {', '.join(missing_models)}.")
    return trees


def _assemble_tree(nodes: pa.Table, tree_name: str) -> Tree:
    """Validate one tree's nodes and build a `Tree` indexed in breadth-first order."""
    not_null = {
        column: nodes[column].is_valid().to_numpy() for column in nodes.column_names
    }
    is_inner = not_null["left_id"] | not_null["right_id"]
    is_split = (
        not_null["left_id"]
        & not_null["right_id"]
        & not_null["feature"]
        & not_null["threshold"]
    )
    if not np.where(is_inner, is_split, not_null["leaf_value"]).all():
        raise ReleaseError(
            f"{tree_name} is broken: a node is neither a whole split nor a leaf with a value."
        )
    if (
        unlisted_features := nodes["feature"]
        .filter(is_inner & ~not_null["position"])
        .to_pylist()
    ):
        raise ReleaseError(
            f"{tree_name} tests the unlisted feature {unlisted_features[0]}."
        )

    levels = _group_nodes_by_level(nodes, is_inner, tree_name)
    level_order = np.concatenate(levels)
    inner_mask = is_inner[level_order]

    def read_column(name: str, mask: np.ndarray, default: float) -> np.ndarray:
        return np.where(
            mask, nodes[name].fill_null(default).to_numpy()[level_order], default
        )

    tree = Tree(
        feature=read_column("position", inner_mask, 0).astype(np.intp),
        threshold=read_column("threshold", inner_mask, -np.inf),
        missing_left=read_column("missing_left", inner_mask, False),
        right=np.where(
            inner_mask, 2 * np.cumsum(inner_mask), np.arange(len(level_order))
        ),
        cover=nodes["cover"].to_numpy()[level_order],
        value=read_column("leaf_value", ~inner_mask, 0.0),
        gain=read_column("gain", inner_mask, 0.0),
        depth=len(levels) - 1,
    )
    return (
        tree
        if not_null["gain"][is_inner].all()
        else replace(tree, gain=_estimate_split_gains(tree))
    )


def _estimate_split_gains(tree: Tree) -> np.ndarray:
    """Estimate missing training gains as the cover-weighted squared deviation of each split's child means."""
    node_means = tree.value.copy()
    gains = np.zeros(len(tree.right))
    inner = tree.inner
    children = np.stack([tree.right[tree.inner] - 1, tree.right[tree.inner]])
    for _ in range(tree.depth):
        node_means[inner] = (tree.cover[children] * node_means[children]).sum(
            axis=0
        ) / tree.cover[children].sum(axis=0)
    gains[inner] = (
        tree.cover[children] * (node_means[children] - node_means[inner]) ** 2
    ).sum(axis=0)
    return gains


def _group_nodes_by_level(
    nodes: pa.Table, is_inner: np.ndarray, tree_name: str
) -> list[np.ndarray]:
    """Validate the tree structure and return row indices by level, root first, with siblings adjacent."""
    child_indices = (
        pc.index_in(nodes[side], nodes["node_id"]).fill_null(-1)
        for side in ("left_id", "right_id")
    )
    children = np.column_stack([indices.to_numpy() for indices in child_indices])
    if (children[is_inner] < 0).any():
        raise ReleaseError(f"{tree_name} is broken: a child is absent.")
    parent_counts = np.bincount(children[is_inner].ravel(), minlength=len(nodes))
    levels = [np.flatnonzero(parent_counts == 0)]
    if len(levels[0]) != 1 or parent_counts.max() > 1:
        raise ReleaseError(
            f"{tree_name} is broken: it needs one root, and one parent for every other node."
        )
    while (inner := levels[-1][is_inner[levels[-1]]]).size:
        levels.append(children[inner].ravel())
    if sum(map(len, levels)) != len(nodes):
        raise ReleaseError(
            f"{tree_name} is broken: some nodes cannot be reached from its root."
        )
    return levels


def trees_to_dataframe(
    spark: SparkSession, trees: Mapping[str, Sequence[Tree]], features: Sequence[str]
) -> DataFrame:
    """Convert the models' trees to a DataFrame with the `model_nodes` schema."""
    feature_names = np.array(features)
    tables = []
    root_id = 1
    for model, tree_no, tree in (
        (model, *entry) for model in trees for entry in enumerate(trees[model])
    ):
        node_indices = np.arange(len(tree.right))
        is_leaf = tree.right == node_indices
        columns = [
            pa.array(root_id + node_indices),
            pa.array([model] * len(node_indices)),
            pa.array([tree_no] * len(node_indices), pa.int32()),
            pa.array(feature_names[tree.feature], mask=is_leaf),
            pa.array(tree.threshold, mask=is_leaf),
            pa.array(root_id + tree.right - 1, mask=is_leaf),
            pa.array(root_id + tree.right, mask=is_leaf),
            pa.array(tree.missing_left, mask=is_leaf),
            pa.array(tree.cover),
            pa.array(tree.value, mask=~is_leaf),
            pa.array(tree.gain, mask=is_leaf),
        ]
        tables.append(pa.table(columns, names=_SCHEMA.names))
        root_id += len(node_indices)
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks(), _SCHEMA)
