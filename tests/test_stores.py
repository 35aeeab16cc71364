"""Tests that incremental stores match a batch job regardless of batching, replays or failures."""

from datetime import date

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.errors import InputError, ModelError
from creditloom.features.ledger import clean_ledger, build_monthly_summary
from creditloom.features.loans import clean_loans
from creditloom.features.trends import with_trends
from creditloom.plans.revisions import (
    LoanBookStore,
    compare_segment_risk,
)
from creditloom.queries.sql import statement
from creditloom.risk.scorecard import RISK_GROUP, SEGMENT_RISK_SCHEMA
from creditloom.sources.versioned import VersionedTable
from creditloom.streaming.inbox import process_available_files
from creditloom.streaming.ledger import AlertStore, FeatureStore, MonthStore
from creditloom.streaming.scoring import DecisionStore, PredictionStore
from tests.builders import (
    make_application,
    collect_by_key,
    make_ledger_entry,
    make_df,
    make_leaf,
    make_loan,
    score,
)
from tests.compare import assert_same_rows


def make_ledger_df(spark, *rows):
    return make_df(spark, "ledger_entries", rows)


def test_stream_processes_rows_exactly_once_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        make_ledger_entry(1, hour=9, amount="10.10", balance=50),
        make_ledger_entry(2, hour=9, amount=30, balance=20),
    ]
    second_batch = [
        first_batch[0],
        make_ledger_entry(3, hour=1, amount=7, balance=900),
        make_ledger_entry(4, hour=2, amount=None),
    ]
    third_batch = [
        first_batch[1],
        make_ledger_entry(5, hour=10, balance=None),
        make_ledger_entry(6, month=2, name_orig="C2"),
    ]
    inbox_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    for batch in (first_batch, second_batch, third_batch):
        make_ledger_df(spark, *batch).write.mode("append").parquet(inbox_dir)

    original_write = VersionedTable.write

    def fail_on_second_totals_write(table, df, **options):
        if table.key and table.version():
            raise OSError("stopped")
        original_write(table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "write", fail_on_second_totals_write)
        process_available_files(
            MonthStore(spark, store_dir), inbox_dir, files_per_batch=1
        )

    store = MonthStore(spark, store_dir)
    assert store.totals.version() < store.ledger.version()
    ledger_df = clean_ledger(
        make_ledger_df(spark, *first_batch, *second_batch, *third_batch)
    )
    assert_same_rows(
        process_available_files(store, inbox_dir, files_per_batch=1),
        build_monthly_summary(ledger_df),
    )
    assert_same_rows(store.ledger.read(), ledger_df)


def test_ratio_is_zero_for_null_mean_balance_in_batch_and_store(spark, tmp_path):
    first_batch = [
        make_ledger_entry(1, balance=None),
        make_ledger_entry(2, name_orig="C2", balance=None),
    ]
    second_batch = [
        make_ledger_entry(3, balance=None),
        make_ledger_entry(4, name_orig="C2", balance=0),
    ]
    store = MonthStore(spark, str(tmp_path))
    for batch in (first_batch, second_batch):
        store.add(make_ledger_df(spark, *batch))
    for monthly_df in (
        store.read(),
        build_monthly_summary(
            clean_ledger(make_ledger_df(spark, *first_batch, *second_batch))
        ),
    ):
        ratios_df = monthly_df.select("customer_id", "max_withdrawal_to_balance")
        assert dict(ratios_df.collect()) == {"C1": 0, "C2": 100}


def test_single_customer_batch_reads_only_its_bucket(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.add(
        make_ledger_df(
            spark, *(make_ledger_entry(i, name_orig=f"C{i}") for i in range(40))
        )
    )
    files = list(tmp_path.glob("*/commit=*/bucket=*/*.parquet"))
    other_bucket_files = [
        file for file in files if "C1" not in set(pd.read_parquet(file)["customer_id"])
    ]
    assert len(other_bucket_files) == len(files) - 2 > 8
    for file in other_bucket_files:
        file.write_text("made unreadable for the test")
    store.add(make_ledger_df(spark, make_ledger_entry(100, month=2)))
    rewritten = store.features.changes(after=1).orderBy("month_key").collect()
    assert [row.txn_count_lag1 for row in rewritten] == [0, 1]


def test_late_arriving_row_retracts_alert_for_later_month(spark, tmp_path):
    store = AlertStore(spark, str(tmp_path))
    balance_drop_entries = [
        make_ledger_entry(4, month=4, balance=1000),
        make_ledger_entry(5, month=4, hour=1, balance=10),
    ]
    store.add(
        make_ledger_df(
            spark,
            make_ledger_entry(1, month=1, balance=500),
            make_ledger_entry(3, month=3),
            *balance_drop_entries,
        )
    )
    (alert,) = store.read().collect()
    assert (alert.month_key.month, alert.balance_slope_3m) == (4, -245)
    store.add(make_ledger_df(spark, make_ledger_entry(2, month=2, balance=5)))
    assert store.read().isEmpty()


def test_refresh_updates_only_customers_with_new_rows(spark, tmp_path):
    first_batch = [
        make_ledger_entry(1, month=1),
        make_ledger_entry(2, month=3),
        make_ledger_entry(3, month=4),
        make_ledger_entry(4, name_orig="C2"),
    ]
    second_batch = [
        make_ledger_entry(5, month=2, balance=7),
        make_ledger_entry(6, month=3, hour=1, balance=8),
        first_batch[3],
    ]
    store = FeatureStore(spark, str(tmp_path))
    for batch in (first_batch, second_batch, second_batch):
        store.add(make_ledger_df(spark, *batch))

    stored_df = store.read(since=1)
    expected_df = with_trends(
        build_monthly_summary(
            clean_ledger(make_ledger_df(spark, *first_batch, *second_batch))
        )
    )
    assert_same_rows(stored_df.drop("row_state"), expected_df)
    states = [
        row.row_state for row in stored_df.orderBy("customer_id", "month_key").collect()
    ]
    assert states == ["carried", "new", "amended", "carried", "carried"]
    assert [row.customer_id for row in store.features.changes(after=1).collect()] == [
        "C1"
    ] * 4


def test_each_application_gets_one_decision(spark, tmp_path):
    model_path = str(tmp_path / "model")
    with pytest.raises(ModelError, match="missing"):
        DecisionStore(spark, str(tmp_path), model_path)
    make_df(
        spark, "serving_trees", [{"tree_id": 1, "nodes": [make_leaf(0, 1)]}]
    ).write.parquet(model_path)
    store = DecisionStore(spark, str(tmp_path), model_path)
    valid = make_application(1)
    invalid = make_application(2, dti="high")
    for batch in ([valid, valid], [invalid, valid]):
        store.add(make_df(spark, "loan_applications", batch))
    assert_same_rows(
        store.read().drop("submitted_at"),
        [(1, "scored", "", 0.5, "High"), (2, "rejected", "dti", None, None)],
    )


def test_upsert_keeps_latest_score_and_breaks_ties_by_highest(spark, tmp_path):
    loan_rows = [
        make_loan(1),
        make_loan(2),
        make_loan(3),
        make_loan(4, issue_d="Dec-2015"),
    ]
    store = PredictionStore(
        spark, str(tmp_path), clean_loans(make_df(spark, "loan_book", loan_rows))
    )
    first_batch = [score(loan_id, 0.5, day=5) for loan_id in (1, 2, 3, 4, 99)]
    second_batch = [
        score(1, 0.9, day=4),
        score(1, 2.0, day=9),
        score(1, 0.9, day=9, model="other"),
    ]
    second_batch += [score(2, 0.6, day=5), score(3, 0.1, day=6)]
    for batch in (first_batch, second_batch, first_batch):
        store.add(make_df(spark, "loan_scores", batch))
    stored_df = store.read().select("loan_id", "default_probability")
    assert dict(stored_df.collect()) == {1: 0.5, 2: 0.6, 3: 0.1}
    assert store.predictions.changes(after=2).isEmpty()


def test_older_revisions_never_overwrite_newer_ones(spark, tmp_path):
    def make_revision(revision_id, loan_id, day, **fields):
        revised_at = f"{date(2019, 1, day)}T00:00:00"
        return make_loan(
            loan_id, revision_id=revision_id, revised_at=revised_at, **fields
        )

    newer_batch = [make_revision(5, 1, day=2, grade=None), make_revision(6, 3, day=2)]
    older_batch = [
        make_revision(9, 1, day=1),
        make_revision(4, 1, day=2),
        make_revision(7, 3, day=2, grade="G"),
    ]
    store = LoanBookStore(spark, str(tmp_path))
    with pytest.raises(InputError, match="no loan book"):
        store.merge(make_df(spark, "loan_revisions", newer_batch))
    store.start(make_df(spark, "loan_book", [make_loan(1), make_loan(2), make_loan(2)]))
    for batch in (newer_batch, older_batch, newer_batch):
        store.merge(make_df(spark, "loan_revisions", batch))
    assert_same_rows(
        store.read().select("loan_id", "grade", "revision_id", "change_type"),
        [(1, None, 5, "updated"), (2, "B", None, "kept"), (3, "G", 7, "inserted")],
    )


def test_segment_with_no_remaining_loans_is_reported_with_zeros(spark):
    segment = {
        **dict.fromkeys(RISK_GROUP, "x"),
        "total_loans": 2,
        "concentration_flag": "Normal",
    }
    comparison_df = compare_segment_risk(
        make_df(spark, SEGMENT_RISK_SCHEMA, [segment]),
        make_df(spark, SEGMENT_RISK_SCHEMA, []),
    )
    row = collect_by_key(comparison_df, "region")["x"]
    assert (row.loans_before, row.loans_after, row.concentration_flag) == (2, 0, None)
