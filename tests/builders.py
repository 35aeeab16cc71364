"""Builders for small test tables. All accounts, loans and applications are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.master import MODEL_FEATURES
from creditloom.sources.schemas import SOURCE_SCHEMAS, Schema, create_literal_df


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame using a schema or a source table name; omitted values are null."""
    schema = SOURCE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return create_literal_df(
        spark, ([row.get(name) for name in schema] for row in rows), schema
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def make_ledger_entry(
    txn_id: int, month: int = 1, hour: int = 0, balance=100, **overrides
) -> dict:
    """Build a ledger entry in the given month of 2019."""
    month_offset_hours = (
        int((datetime(2019, month, 1) - datetime(2019, 1, 1)).total_seconds()) // 3600
    )
    return {
        "txn_id": txn_id,
        "step": month_offset_hours + hour + 1,
        "txn_type": "PAYMENT",
        "amount": 10,
        "name_orig": "C1",
        "new_balance_orig": balance,
        "is_fraud": 0,
        **overrides,
    }


def make_loan(loan_id: int, **overrides) -> dict:
    return {
        "loan_id": loan_id,
        "loan_amnt": 10_000,
        "term": " 36 months",
        "int_rate": "12.5%",
        "installment": 335,
        "grade": "B",
        "sub_grade": "B2",
        "annual_inc": 60_000,
        "loan_status": "Fully Paid",
        "dti": 15.0,
        "issue_d": "Mar-2016",
        "addr_state": "CA",
        "fico_range_low": 700.0,
        "fico_range_high": 704.0,
        "open_acc": 8,
        "pub_rec": 0,
        "revol_util": "40%",
        "revol_bal": 5000,
        "total_acc": 20,
        **overrides,
    }


def score(
    loan_id: int, value: float | None, day: int = 1, model: str = "champion"
) -> dict:
    scored_at = f"2019-01-{day:02d}T00:00:00"
    return {
        "loan_id": loan_id,
        "model_name": model,
        "score": value,
        "scored_at": scored_at,
    }


def make_application(application_id: int, **overrides) -> dict:
    """Build a valid application with only the required fields populated by default."""
    return {
        "application_id": application_id,
        "submitted_at": "2019-01-01T09:00:00",
        "loan_amnt": "10000",
        "term_months": "36",
        "int_rate": "12.5",
        "installment": "335",
        "grade": "B",
        "annual_inc": "60000",
        "dti": "15",
        "fico_low": "700",
        "fico_high": "704",
        "revol_util": "40",
        "revol_bal": "5000",
        **overrides,
    }


def split(
    feature: str, threshold: float, yes_pos: int, no_pos: int, cover: float, gain=1.0
) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "yes_pos": yes_pos,
        "no_pos": no_pos,
        "cover": cover,
        "gain": gain,
    }


def make_leaf(value: float, cover: float) -> dict:
    return {"leaf_value": value, "cover": cover}


def make_features_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a model feature DataFrame with loan IDs starting at 0; omitted features default to 0."""
    schema = {"loan_id": "bigint", **dict.fromkeys(MODEL_FEATURES, "double")}
    defaults = dict.fromkeys(MODEL_FEATURES, 0.0)
    return make_df(
        spark, schema, ({"loan_id": i, **defaults, **row} for i, row in enumerate(rows))
    )
