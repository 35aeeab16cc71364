"""Tests for Shapley attribution and scoring with full binary trees. Trees and loans are synthetic."""

import numpy as np
import pytest

from creditloom.features.master import MODEL_FEATURES
from creditloom.models import shapley
from creditloom.models.trees import load_forest, log_odds
from tests.brute_force import shapley_by_subsets, expected_tree_value
from tests.builders import make_features_df, make_df, make_leaf, split


def make_full_tree(depth: int) -> list[dict]:
    split_indices = range(2**depth - 1)
    splits = [
        split(MODEL_FEATURES[n % 7], 2 + n % 5, 2 * n + 1, 2 * n + 2, 2)
        for n in split_indices
    ]
    nodes = splits + [make_leaf(n / 100, 1 + n % 3) for n in range(2**depth)]
    for node in reversed(splits):
        node["cover"] = nodes[node["yes_pos"]]["cover"] + nodes[node["no_pos"]]["cover"]
    return nodes


def make_forest(spark, nodes):
    return load_forest(
        make_df(spark, "serving_trees", [{"tree_id": 0, "nodes": nodes}])
    )


def loans(count: int) -> np.ndarray:
    return (
        np.random.default_rng(0)
        .integers(0, 9, (count, len(MODEL_FEATURES)))
        .astype(float)
    )


def test_adjacent_leaves_share_one_contribution_table(spark, monkeypatch):
    nodes = make_full_tree(6)
    features = loans(3).T.copy()
    calls, original = [], shapley._product_shapley
    monkeypatch.setattr(
        shapley, "_product_shapley", lambda *args: calls.append(args) or original(*args)
    )
    points, weights = np.polynomial.legendre.leggauss(3)
    quadrature = list(zip((points + 1) / 2, weights / 2))
    contributions = np.zeros_like(features)
    shapley._accumulate_leaf_contributions(
        *make_forest(spark, nodes), {}, features, quadrature, contributions
    )
    assert len(calls) <= 16
    for values, actual in zip(features.T.tolist(), contributions.T):
        expected = shapley_by_subsets([nodes], dict(zip(MODEL_FEATURES, values)))
        assert dict(zip(MODEL_FEATURES, actual)) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("depth", [7, 9])
def test_forest_is_traversed_once_across_arrow_batches(spark, configure, depth):
    traversal_count = spark.sparkContext.accumulator(0)

    class CountingTuple(tuple):
        def __iter__(self):
            traversal_count.add(1)
            return tuple.__iter__(self)

    nodes = make_full_tree(depth)
    feature_rows = [dict(zip(MODEL_FEATURES, row)) for row in loans(300).tolist()]
    features_df = make_features_df(spark, feature_rows).repartition(1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    scored = features_df.select(
        "loan_id", log_odds(CountingTuple(make_forest(spark, nodes)))
    ).collect()
    expected = [
        expected_tree_value(nodes, row, set(MODEL_FEATURES)) for row in feature_rows
    ]
    assert sorted(scored) == list(enumerate(expected))
    assert traversal_count.value == 1
