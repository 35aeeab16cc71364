"""Source table schemas and schema enforcement helpers."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

from creditloom.errors import InputError
from creditloom.functions.numbers import MONEY

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]

# Columns of a raw ledger file.
LEDGER_FILE_SCHEMA: Schema = {
    "txn_id": "bigint",
    "step": "int",
    "txn_type": "string",
    "amount": MONEY,
    "name_orig": "string",
    "old_balance_orig": MONEY,
    "new_balance_orig": MONEY,
    "name_dest": "string",
    "is_fraud": "int",
}

# Loan export columns used by the jobs.
LOAN_TERMS_SCHEMA: Schema = {
    "loan_amnt": MONEY,
    "term": "string",
    "int_rate": "string",
    "installment": MONEY,
    "grade": "string",
    "sub_grade": "string",
    "annual_inc": MONEY,
    "loan_status": "string",
    "dti": "double",
    "issue_d": "string",
    "addr_state": "string",
    "fico_range_low": "double",
    "fico_range_high": "double",
    "open_acc": "int",
    "pub_rec": "int",
    "revol_util": "string",
    "revol_bal": MONEY,
    "total_acc": "int",
}

# Columns of a raw loan file.
LOAN_FILE_SCHEMA: Schema = {
    "loan_id": "bigint",
    **LOAN_TERMS_SCHEMA,
    "purpose": "string",
    "borrower_note": "string",
}

# Application form fields: loan details, the applicant's latest monthly activity and its trends.
APPLICATION_FIELDS = (
    "loan_amnt",
    "term_months",
    "int_rate",
    "installment",
    "grade",
    "annual_inc",
    "dti",
    "fico_low",
    "fico_high",
    "open_acc",
    "revol_util",
    "revol_bal",
    "pub_rec",
    "txn_count",
    "mean_amount",
    "std_amount",
    "total_outflow",
    "total_inflow",
    "cashout_amount",
    "closing_balance",
    "mean_balance",
    "std_balance",
    "distress_duration_6m",
    "balance_slope_3m",
    "txn_count_lag1",
    "mom_change_pct",
)

TREE_NODE_TYPE = (
    "struct<feature:string,threshold:double,yes_pos:int,no_pos:int,"
    "leaf_value:double,cover:double,gain:double>"
)

# Required columns of each source table; extra columns are allowed.
SOURCE_SCHEMAS: Mapping[str, Schema] = {
    "ledger_entries": {
        name: data_type
        for name, data_type in LEDGER_FILE_SCHEMA.items()
        if name != "name_dest"
    },
    "loan_book": {"loan_id": "bigint", **LOAN_TERMS_SCHEMA},
    "loan_revisions": {
        "revision_id": "bigint",
        "loan_id": "bigint",
        "revised_at": "timestamp_ntz",
        **LOAN_TERMS_SCHEMA,
    },
    "account_links": {"loan_id": "bigint", "customer_id": "string"},
    "loan_scores": {
        "loan_id": "bigint",
        "model_name": "string",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
    "loan_applications": {
        "application_id": "bigint",
        "submitted_at": "timestamp_ntz",
        **dict.fromkeys(APPLICATION_FIELDS, "string"),
    },
    "affiliate_forecasts": {
        "book_id": "bigint",
        "segment_id": "string",
        "month_key": "date",
        "is_forecast": "boolean",
        "actual_cash_flow": MONEY,
        "forecasted_cash_flow": MONEY,
        "lower_bound": MONEY,
        "upper_bound": MONEY,
        "backtest_forecast": MONEY,
        "benchmark_forecast": MONEY,
    },
    "state_regions": {"addr_state": "string", "region_name": "string"},
    "serving_trees": {"tree_id": "bigint", "nodes": f"array<{TREE_NODE_TYPE}>"},
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, dataset_name: str) -> DataFrame:
    """Select and cast the declared columns, raising ``InputError`` if any are missing."""
    present = set(df.columns)
    missing = [column for column in schema if column not in present]
    if missing:
        raise InputError(
            f"{dataset_name} lacks the needed column(s): {', '.join(missing)}"
        )
    return df.selectExpr(
        *(f"cast(`{c}` as {data_type}) as `{c}`" for c, data_type in schema.items())
    )


def table_literal(rows: Iterable[Sequence], schema: Schema) -> Column:
    """Build a literal array of structs from a small number of rows."""
    rows_json = json.dumps([dict(zip(schema, row)) for row in rows], default=str)
    return from_json(lit(rows_json), f"array<struct<{to_ddl(schema)}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from a query plan literal, so reading it needs no Python worker."""
    return spark.tvf.inline(table_literal(rows, schema))
