"""Tests that mart inputs are built with minimal shuffling. All accounts and loans are synthetic."""

import pytest

from creditloom.features.ledger import clean_ledger, build_monthly_summary
from creditloom.features.loans import is_recent
from creditloom.features.master import build_recent_master_rows
from creditloom.features.trends import with_trends
from creditloom.operators.joins import SPLIT_OPTION
from creditloom.portfolio import Portfolio
from creditloom.sources.tables import table_path
from tests.builders import make_ledger_entry, make_df, make_loan
from tests.compare import assert_same_rows
from tests.job_costs import collect_job_metrics


@pytest.fixture
def lender(spark, tmp_path) -> Portfolio:
    """Return a portfolio whose hot key, account C0, is linked only to an older loan.

    The last few loans have no ledger entries.
    """
    entries = [
        make_ledger_entry(n, 1 + n % 12, balance=n, name_orig=f"C{n // 12}")
        for n in range(240)
    ]
    entries += [
        make_ledger_entry(300 + n, hour=n, balance=n**3, name_orig="C0")
        for n in range(20)
    ] * 2
    sources = {
        "ledger_entries": entries,
        "loan_book": [make_loan(n, issue_d=f"Mar-{2015 + n % 2}") for n in range(26)],
        "account_links": [
            {"loan_id": n, "customer_id": f"C{n}"} for n in (1, *range(23))
        ],
    }
    for name, rows in sources.items():
        make_df(spark, name, rows).coalesce(1).write.parquet(
            table_path(str(tmp_path), name)
        )
    return Portfolio(spark, str(tmp_path))


def test_non_skewed_accounts_are_shuffled_once(spark, lender):
    metrics = collect_job_metrics(spark, lambda: lender.monthly_features)
    assert metrics.shuffled_rows < 1.2 * lender.table("ledger_entries").count()


def test_skew_handling_does_not_change_features(lender, configure):
    configure(SPLIT_OPTION, "20")
    expected_df = with_trends(
        build_monthly_summary(clean_ledger(lender.table("ledger_entries")))
    )
    assert_same_rows(lender.monthly_features, expected_df)


def test_recent_loans_are_scaled_using_monthly_features_of_all_loans(lender):
    recent_df = build_recent_master_rows(lender.linked_loans, lender.latest_months)
    assert_same_rows(recent_df, lender.latest_master.filter(is_recent()))
