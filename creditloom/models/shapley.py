"""Exact Shapley feature contributions to a tree model's log odds.

Uses the path-dependent TreeSHAP value function (Lundberg et al., 2018): a split on a known feature
follows the row's branch, and any other split takes the cover-weighted mean of its children. Each
leaf then adds its value times a product with one factor per feature on its path. For a known
feature, the factor is 1 if the row satisfies the path's conditions and 0 otherwise; for an unknown
feature, it is the path's cover fraction. The Shapley value of such a product is the integral of a
polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from creditloom.features.master import MODEL_FEATURES
from creditloom.models.batches import (
    matrix_to_arrays,
    feature_array,
    iter_feature_matrices,
)
from creditloom.models.trees import Forest, Node

# A row's conditions are packed into a one-byte bitmask that indexes the lookup table.
MAX_TABULATED_CONDITIONS = 8

# Maps each feature on the path to a node to its cover fraction and a mask of the matching rows.
_Path = dict[int, tuple[float, np.ndarray]]


def compute_shapley_values(forest: Forest) -> Column:
    """Return a struct column with each row's Shapley values and feature ranking.

    ``contributions`` is in ``MODEL_FEATURES`` order. ``strongest`` holds the feature indices sorted
    by descending absolute contribution, with ties broken by ascending feature name.
    """
    nodes, weights = np.polynomial.legendre.leggauss(
        max(1, (max(map(_tree_depth, forest)) + 1) // 2)
    )
    quadrature = list(zip((nodes + 1) / 2, weights / 2))
    name_order = np.argsort(MODEL_FEATURES).astype(np.int32)

    @arrow_udf("contributions array<double>, strongest array<int>")
    def shapley_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in iter_feature_matrices(batches):
            totals = np.zeros_like(features)
            for root in forest:
                _accumulate_leaf_contributions(root, {}, features, quadrature, totals)
            ranked_indices = name_order[
                np.argsort(-np.abs(totals[name_order].T), kind="stable")
            ]
            fields = [matrix_to_arrays(totals.T), matrix_to_arrays(ranked_indices)]
            yield pa.StructArray.from_arrays(fields, ["contributions", "strongest"])

    return shapley_values(feature_array())


def base_value(forest: Forest) -> float:
    """Return the expected log odds. Adding a row's contributions gives its predicted log odds."""

    def expected_value(node: Node) -> float:
        if node.feature is None:
            return node.value
        weighted_sum = node.yes.cover * expected_value(
            node.yes
        ) + node.no.cover * expected_value(node.no)
        return weighted_sum / (node.yes.cover + node.no.cover)

    return sum(map(expected_value, forest))


def _tree_depth(node: Node) -> int:
    return (
        0
        if node.feature is None
        else 1 + max(_tree_depth(node.yes), _tree_depth(node.no))
    )


def _iter_splits(node: Node) -> Iterator[Node]:
    if node.feature is not None:
        yield node
        yield from _iter_splits(node.yes)
        yield from _iter_splits(node.no)


def _iter_branches(
    split: Node, path: _Path, yes_mask: np.ndarray
) -> Iterator[tuple[Node, _Path]]:
    fraction, path_mask = path.get(split.feature, (1.0, None))
    for child, mask in ((split.yes, yes_mask), (split.no, ~yes_mask)):
        child_fraction = fraction * child.cover / (split.yes.cover + split.no.cover)
        yield child, {
            **path,
            split.feature: (
                child_fraction,
                mask if path_mask is None else path_mask & mask,
            ),
        }


def _iter_leaves(
    node: Node, path: _Path, split_masks: Iterator[np.ndarray]
) -> Iterator[tuple[Node, _Path]]:
    """Yield each leaf with its path. ``split_masks`` must be in ``_iter_splits`` order."""
    if node.feature is None:
        yield node, path
    else:
        for child, child_path in _iter_branches(node, path, next(split_masks)):
            yield from _iter_leaves(child, child_path, split_masks)


def _accumulate_leaf_contributions(
    node: Node, path: _Path, features: np.ndarray, quadrature: list, totals: np.ndarray
) -> None:
    """Add the contributions of all leaves in the node's subtree to ``totals``."""
    splits = list(islice(_iter_splits(node), MAX_TABULATED_CONDITIONS + 1))
    masks = [mask for _, mask in path.values()]
    if 0 < len(path) + len(splits) <= MAX_TABULATED_CONDITIONS:
        # Contributions depend only on which conditions hold, so compute them once per bitmask.
        masks += [features[split.feature] < split.threshold for split in splits]
        bitmasks = sum(
            mask.view(np.uint8) * 2**bit for bit, mask in enumerate(masks)
        ).astype(np.intp)
        for feature, lookup_table in _tabulate_contributions(
            node, path, splits, quadrature
        ):
            totals[feature] += lookup_table.take(bitmasks, mode="wrap")
    elif splits:
        for child, child_path in _iter_branches(
            node, path, features[node.feature] < node.threshold
        ):
            _accumulate_leaf_contributions(
                child, child_path, features, quadrature, totals
            )
    elif path:
        fractions = np.array([[fraction] for fraction, _ in path.values()])
        totals[list(path)] += node.value * _product_shapley(
            fractions, np.array(masks), quadrature
        )


def _tabulate_contributions(
    node: Node, path: _Path, splits: list[Node], quadrature: list
) -> Iterator[tuple[int, np.ndarray]]:
    """Build a lookup table per feature of the subtree's contributions, indexed by bitmask.

    The low bits encode which path conditions hold, and the remaining bits which split conditions.
    """
    n_bits = len(path) + len(splits)
    masks = iter((np.arange(2**n_bits) >> np.arange(n_bits)[:, None]) & 1 == 1)
    prefix_path = {
        feature: (fraction, next(masks)) for feature, (fraction, _) in path.items()
    }
    leaves = list(_iter_leaves(node, prefix_path, masks))
    used_features = sorted({*path, *(split.feature for split in splits)})
    unknown = np.ones((len(used_features), len(leaves), 1))
    known = np.ones((len(used_features), len(leaves), 2**n_bits))
    for leaf_index, (_, leaf_path) in enumerate(leaves):
        for feature, (fraction, mask) in leaf_path.items():
            idx = used_features.index(feature), leaf_index
            unknown[idx], known[idx] = fraction, mask
    leaf_values = np.array([[leaf.value] for leaf, _ in leaves])
    return zip(
        used_features,
        (leaf_values * _product_shapley(unknown, known, quadrature)).sum(axis=1),
    )


def _product_shapley(
    unknown: np.ndarray, known: np.ndarray, quadrature: list
) -> np.ndarray:
    """Return Shapley values of a product whose factors (rows) go from ``unknown`` to ``known``."""
    delta = known - unknown
    integral = np.zeros_like(delta)
    for point, weight in quadrature:
        factors = unknown + point * delta
        integral += weight * factors.prod(axis=0) / np.where(factors == 0, 1.0, factors)
    return delta * integral
