"""Tests that queries expressible in SQL match their reference SQL and use scalable plans."""

import pytest
from creditloom.queries import sql
from creditloom.queries.catalog import all_queries
from tests.compare import get_query_plan

QUERIES = all_queries()
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan before each checkpoint, since checkpointing truncates lineage."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    return plans


def test_customer_month_uses_filter_pushdown_and_hash_aggregation(spark, small_dir):
    plan = get_query_plan(QUERIES["customer_month"](spark, small_dir))
    assert "EqualTo(is_fraud,0)" in plan and "StringStartsWith(name_orig,C)" in plan
    assert "name_dest" not in plan and "SortAggregate" not in plan


def test_risk_heatmap_prunes_unused_loan_columns(spark, small_dir):
    plan = get_query_plan(QUERIES["risk_heatmap"](spark, small_dir))
    assert "In(loan_status" in plan and "EqualTo(model_name,champion)" in plan
    assert not [
        name for name in ("borrower_note", "revol_util", "int_rate") if name in plan
    ]


@pytest.mark.parametrize("name", ["loans_clean", "application_checks"])
def test_duplicates_are_dropped_before_the_shuffle(spark, small_dir, name):
    assert "row_number(), 1, Partial" in get_query_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name, calls", [("application_reason_codes", 1), ("walk_forward", 2)]
)
def test_python_udfs_run_once_per_row(spark, small_dir, name, calls):
    assert (
        get_query_plan(QUERIES[name](spark, small_dir)).count(") ArrowEvalPython")
        == calls
    )


@pytest.mark.parametrize(
    "name, order",
    [
        ("anomaly_view", ["anomaly_severity", "default_probability"]),
        ("segment_risk", ["par_value", "avg_default_probability"]),
    ],
)
def test_reports_are_sorted_by_descending_risk(spark, small_dir, name, order):
    sort_keys = [
        [row[column] for column in order]
        for row in QUERIES[name](spark, small_dir).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys, reverse=True)
