import math

import pytest

from creditloom.errors import ModelError
from creditloom.features.master import MODEL_FEATURES
from creditloom.models import explain
from creditloom.models.scoring import read_trees, with_probability
from creditloom.models.trees import load_forest
from tests.brute_force import shapley_by_subsets, expected_tree_value
from tests.builders import collect_by_key, make_features_df, make_df, make_leaf, split
from tests.compare import assert_same_rows

# One feature occurs twice on a path, one leaf has zero cover, and one tree is a single leaf.
TREES = [
    [
        split("dti", 20, 1, 2, 100, gain=4),
        make_leaf(-0.5, 60),
        split("int_rate", 10, 3, 4, 40),
        make_leaf(0.1, 10),
        split("dti", 30, 5, 6, 30, gain=2),
        make_leaf(0.4, 30),
        make_leaf(0.9, 0),
    ],
    [split("fico_mid", 700, 2, 1, 100), make_leaf(-0.2, 70), make_leaf(0.3, 30)],
    [make_leaf(0.05, 100)],
]


def make_trees_df(spark, trees):
    return make_df(
        spark,
        "serving_trees",
        [{"tree_id": i, "nodes": t} for i, t in enumerate(trees)],
    )


def assert_exact_attributions(spark, trees, features_df):
    forest = load_forest(make_trees_df(spark, trees))
    actual_df = explain.explode_attributions(
        explain.with_contributions(features_df, forest), forest
    )
    base_value = sum(expected_tree_value(nodes, {}, set()) for nodes in trees)
    expected = [
        (row.loan_id, feature, value, base_value)
        for row in features_df.collect()
        for feature, value in shapley_by_subsets(trees, row).items()
    ]
    assert_same_rows(actual_df, expected, tolerance=1e-12)


def test_attributions_match_brute_force_shapley_values(spark):
    rows = [
        {"dti": 20, "int_rate": 10, "fico_mid": 700},
        {"dti": 35, "int_rate": 12},
        {"dti": 5},
    ]
    assert_exact_attributions(spark, TREES, make_features_df(spark, rows))


@pytest.mark.parametrize("depth", [8, 9])
def test_attributions_are_exact_for_long_paths(spark, depth):
    nodes = []
    for level, feature in enumerate(MODEL_FEATURES[:depth]):
        cover = depth + 1 - level
        nodes += [
            split(feature, 1, 2 * level + 1, 2 * level + 2, cover),
            make_leaf(level, 1),
        ]
    rows = [dict.fromkeys(MODEL_FEATURES[::step], 2.0) for step in (1, 2)]
    assert_exact_attributions(
        spark, [[*nodes, make_leaf(-3, 1)]], make_features_df(spark, rows)
    )


def test_attributions_are_exact_for_deep_serving_trees(spark, portfolio):
    trees = [row.asDict(True)["nodes"] for row in portfolio.trees.collect()]
    tractable_trees = [
        nodes for nodes in trees if len({node["feature"] for node in nodes}) <= 11
    ]
    assert tractable_trees
    assert_exact_attributions(
        spark, tractable_trees, portfolio.matrix.orderBy("loan_id").limit(4)
    )


def test_value_equal_to_threshold_follows_the_no_branch(spark):
    features_df = make_features_df(
        spark, [{"dti": 20, "int_rate": 10, "fico_mid": 700}, {"dti": 19.999}]
    )
    scored_df = with_probability(features_df, load_forest(make_trees_df(spark, TREES)))
    assert_same_rows(scored_df.select("loan_id", "log_odds"), [(0, 0.25), (1, -0.15)])


def test_serving_model_explanations_are_consistent(portfolio):
    explained_df = portfolio.explained
    forest = portfolio.forest
    shap_pdf = explain.explode_attributions(explained_df, forest).toPandas()
    totals = (
        shap_pdf.groupby("loan_id")["contribution"].sum() + shap_pdf["base_value"][0]
    )
    scored_df = with_probability(explained_df, forest)
    assert_same_rows(scored_df.select("loan_id", "log_odds"), totals.items())

    shap_pdf["size"] = shap_pdf["contribution"].abs()
    ranked_by_loan = shap_pdf.sort_values(
        ["size", "feature"], ascending=[False, True]
    ).groupby("loan_id")
    expected_reasons = [
        (loan_id, *rows[["feature", "contribution"]].head(3).to_numpy().ravel())
        for loan_id, rows in ranked_by_loan
    ]
    assert_same_rows(explain.loan_reason_codes(explained_df), expected_reasons)

    means = shap_pdf.groupby("feature")["size"].mean()
    ranks = means.rank(ascending=False, method="first").astype(int)
    importance_df = explain.feature_importance(explained_df, portfolio.trees)
    assert_same_rows(
        importance_df.select(importance_df.columns[:3]), zip(means.index, means, ranks)
    )


def test_importance_includes_unused_features_and_handles_empty_input(spark):
    trees_df = make_trees_df(spark, TREES)
    empty_df = explain.with_contributions(
        make_features_df(spark, []), load_forest(trees_df)
    )
    importance = collect_by_key(
        explain.feature_importance(empty_df, trees_df), "feature"
    )
    assert len(importance) == 39
    assert importance["dti"][1:] == (None, None, 2, 3.0, 1)
    assert [importance[name].gain_rank for name in ("fico_mid", "int_rate")] == [2, 3]
    assert importance["open_acc"][1:] == (None, None, 0, None, None)


# These malformed models are synthetic test data.
@pytest.mark.parametrize(
    "trees, complaint",
    [
        ([], "no trees"),
        ([[]], "no node at position 0"),
        ([[split("dti", 1, 1, 5, 2), make_leaf(0, 1)]], "no node at position 5"),
        ([[split("dti", 1, 0, 1, 2), make_leaf(0, 1)]], "reaches node 0 twice"),
        (
            [[split("shoe_size", 1, 1, 2, 2), make_leaf(0, 1), make_leaf(0, 1)]],
            "unknown feature",
        ),
        (
            [[split("dti", None, 1, 2, 2), make_leaf(0, 1), make_leaf(0, 1)]],
            "lacks a threshold",
        ),
        ([[make_leaf(math.nan, 1)]], "lacks a value"),
        ([[make_leaf(0, None)]], "lacks a cover"),
    ],
)
def test_rejects_malformed_models(spark, trees, complaint):
    with pytest.raises(ModelError, match=complaint):
        load_forest(make_trees_df(spark, trees))


def test_max_nodes_limits_model_size_regardless_of_shape(spark):
    splits = [split("dti", node, 2 * node + 1, 2 * node + 2, 2) for node in range(511)]
    deep_tree_df = make_trees_df(spark, [splits + [make_leaf(0, 1)] * 512])
    assert len(load_forest(deep_tree_df)) == 1
    with pytest.raises(ModelError, match="1023 nodes, more than the budget of 1000"):
        load_forest(deep_tree_df, max_nodes=1000)


def test_rejects_missing_model_files_and_invalid_schemas(spark, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(ModelError, match="missing"):
        read_trees(spark, path)
    spark.range(1).write.parquet(path)
    with pytest.raises(ModelError, match="malformed"):
        read_trees(spark, path)
