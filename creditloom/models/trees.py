"""Load and validate the saved tree model, and use it to score rows.

A model is a table with one tree per row (``tree_id``, ``nodes``). Its size is checked before it is
collected to the driver. It is then serialized to the tasks, which apply it to Arrow batches.
"""

import math
from collections.abc import Iterator, Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, greatest, lit, size

from creditloom.errors import ModelError
from creditloom.features.master import MODEL_FEATURES
from creditloom.models.batches import feature_array, iter_feature_matrices

MAX_MODEL_NODES = 2_000_000


class Node(NamedTuple):
    """A leaf with a ``value`` in log odds, or a split that sends smaller values to ``yes``."""

    cover: float
    value: float | None = None
    feature: int | None = None
    threshold: float | None = None
    yes: "Node | None" = None
    no: "Node | None" = None


Forest = tuple[Node, ...]


def load_forest(trees_df: DataFrame, max_nodes: int = MAX_MODEL_NODES) -> Forest:
    """Return each tree's root, ordered by ``tree_id``. Raise ``ModelError`` for an invalid model.

    Every task receives the whole model, so ``max_nodes`` caps the node count across all trees.
    """
    (node_count,) = trees_df.agg(F.sum(greatest(size("nodes"), lit(1)))).first()
    if not node_count:
        raise ModelError("the tree model is missing: it has no trees")
    if node_count > max_nodes:
        raise ModelError(
            f"the tree model has {node_count} nodes, more than the budget of {max_nodes}"
        )
    rows = trees_df.select("tree_id", "nodes").toArrow().sort_by("tree_id").to_pylist()
    if len({row["tree_id"] for row in rows}) < len(rows):
        raise ModelError("the tree model is malformed: a tree_id occurs twice")
    return tuple(_build_tree(row["tree_id"], row["nodes"] or []) for row in rows)


def _build_tree(tree_id: int, nodes: Sequence[dict]) -> Node:
    visited: set[int] = set()

    def require(condition: bool, message: str) -> None:
        if not condition:
            raise ModelError(f"the tree model is malformed: tree {tree_id} {message}")

    def is_finite(value: float | None) -> bool:
        return value is not None and math.isfinite(value)

    def build_node(position: int | None) -> Node:
        exists = position in range(len(nodes)) and nodes[position] is not None
        require(exists, f"has no node at position {position}")
        require(position not in visited, f"reaches node {position} twice")
        visited.add(position)
        node = SimpleNamespace(**nodes[position])
        require(
            is_finite(node.cover) and node.cover >= 0,
            f"lacks a cover at node {position}",
        )
        if node.feature is None:
            require(is_finite(node.leaf_value), f"lacks a value at leaf {position}")
            return Node(node.cover, node.leaf_value)
        require(
            node.feature in MODEL_FEATURES,
            f"splits on the unknown feature {node.feature!r}",
        )
        require(is_finite(node.threshold), f"lacks a threshold at node {position}")
        yes = build_node(node.yes_pos)
        no = build_node(node.no_pos)
        require(yes.cover + no.cover > 0, f"has no cover below node {position}")
        return Node(
            node.cover,
            None,
            MODEL_FEATURES.index(node.feature),
            node.threshold,
            yes,
            no,
        )

    return build_node(0)


def log_odds(forest: Forest) -> Column:
    """Predict log odds from a row's model features by summing its leaf value in each tree."""

    @arrow_udf("double")
    def tree_log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in iter_feature_matrices(batches):
            log_odds = np.zeros(features.shape[1])
            for root in forest:
                leaf_values: list[float] = []
                leaf_indices = _find_leaf_indices(root, features, leaf_values)
                log_odds += np.array(leaf_values).take(leaf_indices)
            yield pa.array(log_odds)

    return tree_log_odds(feature_array())


def _find_leaf_indices(
    node: Node, features: np.ndarray, leaf_values: list[float]
) -> np.ndarray:
    """Return each row's leaf index in this subtree, appending its leaves to ``leaf_values``.

    Indices use the narrowest integer dtype that fits, which makes selection much faster than floats.
    """
    if node.feature is None:
        leaf_values.append(node.value)
        return np.int8(0)
    start = len(leaf_values)
    no_indices = _find_leaf_indices(node.no, features, leaf_values)
    offset = len(leaf_values) - start
    yes_indices = _find_leaf_indices(node.yes, features, leaf_values)
    dtype = np.min_scalar_type(start - len(leaf_values))
    is_below = (
        (features[node.feature] < node.threshold)
        .view(np.int8)
        .astype(dtype, copy=False)
    )
    return no_indices + is_below * (
        np.add(yes_indices, offset, dtype=dtype) - no_indices
    )
