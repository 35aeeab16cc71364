"""Tests for point-in-time features and risk tier migration."""

import math
import statistics
from datetime import date

import pandas as pd
import pyarrow.parquet as pq
import pytest
from creditloom.features.point_in_time import features_as_of
from creditloom.queries.behavior import point_in_time_features
from creditloom.queries.models import risk_tier_migration
from creditloom.sources.schemas import SOURCE_SCHEMAS, create_literal_df
from tests.builders import make_ledger_entry, make_df


def test_late_transaction_is_included_from_its_arrival_time(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    balances = ["9000000000.01", "9000000000.02", "9000000000.04"]
    arrival_times = [
        "2019-01-31T10:00:00",
        "2019-02-03T12:00:00",
        "2019-02-05T08:00:00",
    ]
    entries = [
        make_ledger_entry(txn_id, hour=hour, balance=balance, received_at=received_at)
        for txn_id, (hour, balance, received_at) in enumerate(
            zip((5, 9, 1), balances, arrival_times)
        )
    ]
    schema = {**SOURCE_SCHEMAS["ledger_entries"], "received_at": "timestamp_ntz"}
    ledger_df = make_df(spark, schema, entries * 2)
    as_of_times = [
        "2019-01-31T23:00:00",
        "2019-02-03T11:59:59",
        *arrival_times[1:],
        "2020-01-01T00:00:00",
    ]
    as_of_rows = [(1, as_of) for as_of in as_of_times]
    as_of_df = create_literal_df(
        spark, as_of_rows, {"loan_id": "bigint", "at": "timestamp_ntz"}
    )
    links_df = make_df(spark, "account_links", [{"loan_id": 1, "customer_id": "C1"}])
    rows = features_as_of(as_of_df, "at", links_df, ledger_df).orderBy("at").collect()
    assert [row.txn_count for row in rows] == [0, 1, 2, 3, 3]
    assert [row.feature_month for row in rows] == [None, *[date(2019, 1, 1)] * 4]
    assert rows[-1].closing_balance == float(balances[1])
    assert 3 * rows[-1].balance_vol_3m == pytest.approx(
        statistics.stdev([0.01, 0.02, 0.04]), 1e-12
    )
