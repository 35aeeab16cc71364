"""Compare distributed operators with brute-force results, using skewed data across many tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    lit,
    randn,
    spark_partition_id,
    when,
)
from creditloom.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from creditloom.operators.quantiles import estimate_percentiles, exact_percentiles
from creditloom.operators.ranking import with_positions, with_running_totals
from creditloom.operators.stability import population_stability_index
from creditloom.sources.schemas import create_literal_df
from tests import brute_force
from tests.compare import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return data with one dominant group, one single-row group and a third of the scores tied."""
    rng, size = np.random.default_rng(1), 3000
    scores = np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size).round(3))
    groups = rng.choice(["hot", "warm", "cool"], size, p=[0.85, 0.14, 0.01])
    return pd.DataFrame(
        {
            "id": rng.permutation(size),
            "group": ["lone", *groups[1:].tolist()],
            "score": scores,
            "label": (rng.random(size) < scores).astype(int),
        }
    )


def test_positions_are_correct_across_partitions(spark, skewed):
    ranked_df = with_positions(
        spark.createDataFrame(skewed), [desc("score"), "id"], ["group"]
    )
    sorted_pdf = skewed.sort_values(["score", "id"], ascending=[False, True])
    groups = sorted_pdf.groupby("group")["id"]
    expected = zip(sorted_pdf["id"], groups.cumcount(), groups.transform("size"))
    assert_same_rows(ranked_df.select("id", "position", "group_size"), expected)
    max_partition_size = (
        ranked_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < len(skewed) / 4


def test_running_totals_are_correct_across_partitions(spark, skewed):
    totals_df = with_running_totals(
        spark.createDataFrame(skewed), ["label"], ["id"], ["group"]
    )
    sorted_pdf = skewed.sort_values("id")
    labels = sorted_pdf.groupby("group")["label"]
    expected = zip(sorted_pdf["id"], labels.cumsum(), labels.transform("sum"))
    assert_same_rows(totals_df.select("id", "running_label", "all_label"), expected)


@pytest.mark.parametrize("max_sorted", [100_000, 5])
def test_exact_percentiles_handle_wide_ranges_ties_and_nulls(spark, max_sorted):
    rng, size = np.random.default_rng(2), 60_000
    input_pdf = pd.DataFrame(
        {
            "spread": rng.lognormal(0, 4, size) - 1,
            "tied": np.minimum(rng.exponential(60, size).round(), 100),
            "sparse": np.where(np.arange(size) < 2, np.arange(size), np.nan),
            "single": np.where(np.arange(size) < 1, 7.0, np.nan),
            "empty": np.full(size, np.nan),
        }
    )
    percentile_levels = [0, 25, 50, 81, 95, 99, 100]
    input_df = spark.createDataFrame(input_pdf).replace(float("nan"), None)
    actual = exact_percentiles(
        input_df, dict.fromkeys(input_pdf, percentile_levels), max_sorted
    )
    assert actual.pop("empty").values == (None,) * len(percentile_levels)
    for name, percentiles in actual.items():
        assert percentiles.count == input_pdf[name].count()
        assert percentiles.values == pytest.approx(
            np.nanpercentile(input_pdf[name], percentile_levels), 1e-11
        )


def test_estimated_percentiles_are_close_in_rank(spark):
    input_df = spark.range(50_000).select(
        exp(randn(3)).alias("x"), lit(None).alias("none")
    )
    values = input_df.toPandas()["x"]
    *estimates, null_estimate = estimate_percentiles(
        input_df, {"x": [25, 50, 99], "none": [50]}
    ).collect()
    assert tuple(null_estimate) == ("none", 50, 0, None)
    for row in estimates:
        assert row.value_count == len(values)
        assert brute_force.is_close_in_rank(
            row.estimate, values, row.percentile_no / 100
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_preserves_rows_and_distributes_hot_and_null_keys(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = when(col("id") < 1200, 0).when(col("id") >= 2400, col("id"))
    left_df = spark.range(3000).withColumn("key", join_key)
    right_df = spark.range(2700).select(col("id").alias("key"), explode(lit([1, 2])))
    hot_keys_df = find_hot_keys(left_df, "key", rows_per_split=10)
    joined_df = salted_join(
        left_df, right_df, "key", how, hot=hot_keys_df, spread_by="id"
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_hot_keys_are_weighted_by_join_output_rows(spark):
    def make_keys_df(**counts: int):
        rows = [(key,) for key, count in counts.items() for _ in range(count)]
        return create_literal_df(spark, rows, {"key": "string"})

    left_df = make_keys_df(long=8, short=8, few=2, single=1, unmatched=30)
    right_df = make_keys_df(long=5, short=1, few=90, single=90)
    assert_same_rows(find_hot_keys(left_df, "key", 10), [("unmatched", 3)])
    assert_same_rows(
        find_hot_keys(left_df, "key", 10, right_df),
        [("long", 4), ("few", 2), ("unmatched", 3)],
    )


def test_only_tables_within_row_limit_are_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_df = spark.range(1000)
    for max_rows, is_broadcast in ((10, True), (9, False)):
        joined_df = large_df.join(broadcast_if_small(spark.range(10), max_rows), "id")
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 10


def test_stability_index_uses_exact_deciles(spark):
    rng = np.random.default_rng(4)
    samples = {
        "smooth": (rng.normal(size=30_001), rng.normal(0.3, 1.2, 5000)),
        "flag": (rng.random(5000) < 0.15, rng.random(900) < 0.4),
        "constant": (np.ones(50), np.array([0.0, 1.0, 2.0])),
        "tiny": (np.array([1.0, 2.0, 3.0]), np.array([0.5, 1.0, 1.5, 3.0, 9.0])),
    }
    rows = [("no baseline", 1, 1.0)] + [
        (name, period, float(value))
        for name, (baseline, current) in samples.items()
        for period, values in ((None, baseline), (1, current), (2, baseline))
        for value in values
    ]
    input_df = spark.createDataFrame(rows, "name string, period int, value double")
    expected = [
        (name, period, len(baseline), len(values), brute_force.psi(baseline, values))
        for name, (baseline, current) in samples.items()
        for period, values in ((1, current), (2, baseline))
    ]
    assert_same_rows(
        population_stability_index(input_df, "name", "value", "period"), expected
    )
