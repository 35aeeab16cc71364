"""Tests for missing value handling, with hand-computed results for a three-loan portfolio."""

import pytest

from creditloom.features.master import LEDGER_FEATURES
from creditloom.queries import behavior, cashflow, loans, risk
from tests.builders import collect_by_key, make_ledger_entry, make_df, make_loan, score


@pytest.fixture(scope="module")
def book_dir(spark, tmp_path_factory) -> str:
    """Write the source tables for three loans and return their directory.

    Loan 1 has one month of ledger history, loan 2 has an account with no history, and loan 3
    has no account and several missing fields.
    """
    null_fields = dict.fromkeys(
        ("dti", "installment", "addr_state", "pub_rec", "fico_range_low")
    )
    tables = {
        "loan_book": [
            make_loan(1),
            make_loan(2, dti=25.0, addr_state="ca"),
            make_loan(3, term="open", **null_fields),
        ],
        "ledger_entries": [make_ledger_entry(1, balance=None)],
        "account_links": [
            {"loan_id": 1, "customer_id": "C1"},
            {"loan_id": 2, "customer_id": "C9"},
        ],
        "loan_scores": [score(loan_id, 0.8) for loan_id in (1, 2, 3)],
        "state_regions": [{"addr_state": "CA", "region_name": "West"}],
    }
    data_dir = tmp_path_factory.mktemp("book")
    for name, rows in tables.items():
        make_df(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_loans_without_history_have_zero_ledger_features_and_null_interactions(
    spark, book_dir
):
    master = collect_by_key(loans.master_features(spark, book_dir), "loan_id")
    assert [(master[i].customer_id, master[i].month_key) for i in (2, 3)] == [
        ("C9", None),
        (None, None),
    ]
    assert {master[i][name] for i in (2, 3) for name in LEDGER_FEATURES} == {0}
    assert (master[1].max_withdrawal_to_balance, master[1].dti_x_withdrawal) == (
        0,
        1500,
    )
    null_columns = (
        "term_months",
        "fico_mid",
        "interest_burden",
        "dti_x_distress",
        "fico_x_volatility",
    )
    assert {master[3][name] for name in null_columns} == {None} and master[
        3
    ].has_pub_rec == 0


def test_missing_behavior_scores_zero_risk_and_means_skip_nulls(spark, book_dir):
    other_region = collect_by_key(risk.segment_risk(spark, book_dir), "region")["Other"]
    assert (
        other_region.total_loans,
        other_region.at_risk_loans,
        other_region.watchlist_loans,
    ) == (2, 2, 0)
    assert (
        other_region.avg_behavioral_stress_score,
        other_region.avg_dti,
        other_region.avg_fico,
    ) == (0, 25, 702)


def test_sums_skip_nulls_and_single_month_stddev_is_null(spark, book_dir):
    other_region = collect_by_key(cashflow.segment_cashflow(spark, book_dir), "region")[
        "Other"
    ]
    assert (other_region.total_repayments, other_region.net_cash_flow) == (335, -19_665)
    assert other_region.avg_txn_velocity == 0
    stats = behavior.population_stats(spark, book_dir).first()
    assert (stats.row_count, stats.wd_ratio_95th, stats.pop_std_wd_ratio) == (
        1,
        100,
        None,
    )
