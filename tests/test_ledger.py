from datetime import date, datetime

import pytest

from creditloom.features.behavior import behavior_fact
from creditloom.features.ledger import (
    active_customers,
    clean_ledger,
    build_monthly_summary,
)
from creditloom.features.trends import with_calendar_trends, with_trends
from tests.builders import collect_by_key, make_ledger_entry, make_df


def make_customer_months_df(spark, entries):
    return build_monthly_summary(
        clean_ledger(make_df(spark, "ledger_entries", entries))
    )


def test_cleaning_ignores_the_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_entry = make_ledger_entry(1, month=3, hour=9 * 24 + 2)
    invalid_fields = [{"is_fraud": 1}, {"is_fraud": None}, {"step": None}]
    invalid_fields += [{"name_orig": name} for name in ("M1", "c1", " C1", "", None)]
    entries = [dst_gap_entry] * 2 + [make_ledger_entry(2, step=0)]
    entries += [
        make_ledger_entry(10 + i, **fields) for i, fields in enumerate(invalid_fields)
    ]
    valid_rows = collect_by_key(
        clean_ledger(make_df(spark, "ledger_entries", entries)), "txn_id"
    )
    assert {
        txn_id: (row.transaction_date, row.month_key)
        for txn_id, row in valid_rows.items()
    } == {
        1: (datetime(2019, 3, 10, 2), date(2019, 3, 1)),
        2: (datetime(2018, 12, 31, 23), date(2018, 12, 1)),
    }


def test_closing_balance_orders_by_time_then_id_and_skips_nulls(spark):
    entries = [
        make_ledger_entry(2**63 - 1, hour=4, balance=1),
        make_ledger_entry(-(2**63), hour=5, balance=2),
        make_ledger_entry(-5, hour=5, balance=3),
        make_ledger_entry(7, hour=6, balance=None),
    ]
    assert make_customer_months_df(spark, entries).first().closing_balance == 3


def test_monthly_summary_handles_nulls_and_boundary_values(spark):
    summaries = collect_by_key(
        make_customer_months_df(
            spark,
            [
                make_ledger_entry(
                    1, name_orig="C-blank", amount=None, balance=None, txn_type=None
                ),
                make_ledger_entry(2, name_orig="C-spender", balance=-40),
                make_ledger_entry(3, name_orig="C-refund", amount=-10),
                make_ledger_entry(
                    4, name_orig="C-tenth", balance="5.70", txn_type="CASH_IN"
                ),
                make_ledger_entry(
                    5, name_orig="C-tenth", balance="0.30", txn_type="CASH_OUT"
                ),
            ],
        ),
        "customer_id",
    )
    assert set(summaries["C-blank"][2:]) == {0}
    overdrawn = summaries["C-spender"]
    at_threshold = summaries["C-tenth"]
    assert (overdrawn.withdrawal_deposit_ratio, overdrawn.std_amount) == (100, 0)
    assert (overdrawn.overdraft_flag, overdrawn.distress_flag) == (1, 1)
    assert overdrawn.max_withdrawal_to_balance == pytest.approx(0.25)
    assert summaries["C-refund"].withdrawal_deposit_ratio == -100
    assert (at_threshold.overdraft_flag, at_threshold.distress_flag) == (0, 0)


def test_trend_windows_use_active_or_calendar_months(spark):
    monthly_df = make_customer_months_df(
        spark,
        [make_ledger_entry(month, month, balance=10 * month) for month in (1, 2, 4, 8)],
    )
    columns = ("balance_slope_3m", "txn_count_lag1", "distress_duration_6m")

    def collect_trends(df):
        return [
            tuple(row) for row in df.orderBy("month_key").select(*columns).collect()
        ]

    assert collect_trends(with_trends(monthly_df)) == [
        (5, 0, 1),
        (10, 1, 2),
        (15, 1, 3),
        (30, 1, 4),
    ]
    assert collect_trends(with_calendar_trends(monthly_df)) == [
        (5, 0, 1),
        (10, 1, 2),
        (10, 0, 3),
        (40, 0, 2),
    ]


def test_constant_signals_do_not_affect_risk_score(spark):
    fact_df = behavior_fact(
        with_trends(
            make_customer_months_df(
                spark, [make_ledger_entry(1), make_ledger_entry(2, name_orig="C2")]
            )
        )
    )
    assert [row.behavioral_risk_score for row in fact_df.collect()] == [0, 0]


def test_approximate_active_customer_counts_are_within_tolerance(portfolio):
    ledger_pdf = portfolio.ledger.select("customer_id", "transaction_date").toPandas()
    timestamps = ledger_pdf["transaction_date"].dt
    periods = {"All": ledger_pdf}
    for labels in (
        timestamps.strftime("%Y-%m"),
        timestamps.to_period("Q").dt.strftime("%Y-Q%q"),
    ):
        periods |= dict(list(ledger_pdf.groupby(labels)))
    estimated = collect_by_key(active_customers(portfolio.ledger), "period_label")
    assert set(estimated) == set(periods)
    for label, period_pdf in periods.items():
        assert estimated[label].transactions == len(period_pdf)
        assert estimated[label].active_customers == pytest.approx(
            period_pdf.customer_id.nunique(), 0.02
        )


def test_empty_ledger_returns_grand_total_row(spark):
    empty_df = clean_ledger(make_df(spark, "ledger_entries", []))
    assert [tuple(row) for row in active_customers(empty_df).collect()] == [
        ("All", 0, 0, None)
    ]
