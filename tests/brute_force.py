"""Brute-force reference implementations of the metrics, written directly from their definitions."""

import math
from itertools import combinations

import numpy as np

from creditloom.features.master import MODEL_FEATURES


def auc(labels, scores) -> float:
    """Return the fraction of (default, non-default) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def ks(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    bad = scores[labels == 1]
    good = scores[labels == 0]
    return max(
        abs(np.mean(bad >= cutoff) - np.mean(good >= cutoff))
        for cutoff in np.unique(scores)
    )


def psi(baseline, values) -> float:
    sorted_baseline = np.sort(baseline)
    edges = np.array(
        [sorted_baseline[-(-k * len(sorted_baseline) // 10) - 1] for k in range(1, 10)]
    )

    def compute_bin_proportions(sample) -> np.ndarray:
        bins = (edges[None, :] < np.asarray(sample)[:, None]).sum(axis=1)
        return np.maximum(np.bincount(bins, minlength=10) / len(sample), 0.0001)

    actual = compute_bin_proportions(values)
    expected = compute_bin_proportions(baseline)
    return float(np.sum((actual - expected) * np.log(actual / expected)))


def isotonic(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique scores and their isotonic fit, using the max-min formula over all intervals."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts = np.concatenate([[0], np.cumsum(np.bincount(inverse))])
    cum_labels = np.concatenate([[0], np.cumsum(np.bincount(inverse, labels))])
    fitted = np.zeros(len(unique_scores))
    for start in range(len(unique_scores)):
        means = (cum_labels[start + 1 :] - cum_labels[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return unique_scores, fitted


def is_close_in_rank(
    estimate: float, values, quantile: float, rank_error: float = 0.001
) -> bool:
    values = np.asarray(values, dtype=float)
    meets_lower_bound = (
        np.sum(values <= estimate) >= (quantile - rank_error) * len(values) - 1
    )
    return (
        meets_lower_bound
        and np.sum(values < estimate) <= (quantile + rank_error) * len(values) + 1
    )


def expected_tree_value(nodes, row, known_features, node_index=0):
    """Return the tree's expected output conditioned on the row's ``known_features``."""
    node = nodes[node_index]
    if node.get("feature") is None:
        return node["leaf_value"]
    children = (node["yes_pos"], node["no_pos"])
    if node["feature"] in known_features:
        return expected_tree_value(
            nodes,
            row,
            known_features,
            children[row[node["feature"]] >= node["threshold"]],
        )
    return (
        sum(
            nodes[c]["cover"] * expected_tree_value(nodes, row, known_features, c)
            for c in children
        )
        / node["cover"]
    )


def shapley_by_subsets(trees, row):
    shap_values = dict.fromkeys(MODEL_FEATURES, 0.0)
    for nodes in trees:
        features = {node.get("feature") for node in nodes} - {None}
        subsets = (
            frozenset(s)
            for size in range(len(features) + 1)
            for s in combinations(features, size)
        )
        subset_values = {
            subset: expected_tree_value(nodes, row, subset) for subset in subsets
        }
        for subset, value in subset_values.items():
            for feature in features - subset:
                inverse_weight = len(features) * math.comb(
                    len(features) - 1, len(subset)
                )
                shap_values[feature] += (
                    subset_values[subset | {feature}] - value
                ) / inverse_weight
    return shap_values
