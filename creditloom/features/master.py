"""Build the master table and model matrix by joining loans to their borrowers' ledger features."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from creditloom.features.behavior import (
    RISK_WEIGHTS,
    compute_signal_ranges,
    with_risk_score,
)
from creditloom.features.loans import is_recent
from creditloom.functions.numbers import all_not_null
from creditloom.operators.joins import find_hot_keys, salted_join
from creditloom.sources.schemas import Schema, conform_to_schema, create_literal_df
from creditloom.sources.scratch import materialize

# The default model's 39 inputs: ledger, loan and interaction features, plus the risk score.
LEDGER_FEATURES = (
    "txn_count",
    "mean_amount",
    "std_amount",
    "cv_amount",
    "withdrawal_deposit_ratio",
    "cashout_proportion",
    "max_withdrawal_to_balance",
    "overdraft_flag",
    "balance_vol_3m",
    "balance_slope_3m",
    "txn_count_lag1",
    "mean_amount_mom_change",
    "distress_duration_6m",
    "mean_balance",
    "closing_balance",
)
LOAN_FEATURES = (
    "loan_amnt",
    "term_months",
    "int_rate",
    "installment",
    "grade_encoded",
    "annual_inc",
    "dti",
    "fico_mid",
    "open_acc",
    "revol_util",
    "revol_bal",
    "loan_to_income",
    "interest_burden",
    "high_revol_util_flag",
    "has_pub_rec",
)
INTERACTION_FEATURES = {
    "grade_x_distress": ("grade_encoded", "distress_duration_6m"),
    "grade_x_volatility": ("grade_encoded", "balance_vol_3m"),
    "grade_x_withdrawal": ("grade_encoded", "withdrawal_deposit_ratio"),
    "dti_x_distress": ("dti", "distress_duration_6m"),
    "burden_x_overdraft": ("interest_burden", "overdraft_flag"),
    "fico_x_volatility": ("fico_mid", "balance_vol_3m"),
    "dti_x_withdrawal": ("dti", "withdrawal_deposit_ratio"),
    "income_x_cashout": ("annual_inc", "cashout_proportion"),
}
MODEL_FEATURES = (
    *LEDGER_FEATURES,
    *LOAN_FEATURES,
    *INTERACTION_FEATURES,
    "behavioral_risk_score",
)

# Passthrough columns that downstream stages use to label predictions and build segments.
LOAN_LABELS = ("grade", "addr_state")

MASTER_SCHEMA: Schema = {
    "loan_id": "bigint",
    "month_key": "date",
    "customer_id": "string",
    "issue_date": "date",
    "default_flag": "int",
    **dict.fromkeys(MODEL_FEATURES, "double"),
    **dict.fromkeys(LOAN_LABELS, "string"),
    "recency": "string",
}

SPLITS = ("train", "test")

_MIN_MAX_AGGREGATES = {
    f"{prefix}_{signal}": (agg_fn, signal)
    for prefix, agg_fn in (("min", F.min), ("max", F.max))
    for signal in RISK_WEIGHTS
}


def interaction_features() -> dict[str, Column]:
    return {
        name: col(left) * col(right)
        for name, (left, right) in INTERACTION_FEATURES.items()
    }


def join_accounts(
    loans: DataFrame,
    links: DataFrame | None,
    accounts_df: DataFrame,
    how: Literal["inner", "left"] = "left",
    *,
    monthly: bool = False,
) -> DataFrame:
    """Join loans to ``accounts_df`` on ``customer_id`` via the link table.

    One account may be linked to a large share of all loans, and many loans have no account, so
    both hot and null keys are salted. If ``monthly`` is set, ``accounts_df`` is read twice so that
    salting reflects each account's join output size (loans times months). Without ``links``,
    ``loans`` must contain ``customer_id`` and is read twice.
    """
    has_account = col("customer_id").isNotNull()
    valid_links = (
        (loans if links is None else links)
        .select("loan_id", "customer_id")
        .filter(has_account)
    )
    return salted_join(
        loans if links is None else loans.join(valid_links, "loan_id", how),
        accounts_df,
        "customer_id",
        how,
        hot=find_hot_keys(
            valid_links, "customer_id", partners=accounts_df if monthly else None
        ),
        spread_by="loan_id",
    )


def build_master_table(
    loans: DataFrame, links: DataFrame, monthly_features: DataFrame
) -> DataFrame:
    """Build one row per loan and customer-month, with the 39 model features.

    A loan with no ledger history gets one row with its ledger features set to 0. ``recency`` is
    ``latest`` on each loan's last row. The risk score is scaled over the joined rows, whose min and
    max equal those of the borrowers' months, so they are computed without the per-loan fan-out.
    ``monthly_features`` is read several times.
    """
    ledger_features = _select_ledger_features(monthly_features)
    borrowers = (
        loans.select("loan_id").join(links, "loan_id", "left").select("customer_id")
    )
    borrower_months = (
        borrowers.distinct().join(ledger_features, "customer_id", "left").fillna(0)
    )
    joined = _join_months(loans, links, ledger_features, monthly=True)
    return _with_derived_features(joined, compute_signal_ranges(borrower_months))


def build_latest_master_rows(
    loans: DataFrame, links: DataFrame, monthly_features: DataFrame
) -> DataFrame:
    """Build each loan's latest master row without building the full master table.

    A customer's latest month includes the min and max over all their months, so the join produces
    one row per loan while the risk score is still scaled over the borrowers' full history.
    """
    joined = materialize(
        _join_months(loans, links, latest_months(monthly_features), monthly=False)
    )
    return _with_derived_features(joined, _compute_global_ranges(joined))


def latest_months(monthly_features: DataFrame) -> DataFrame:
    """Return each customer's latest month, with their all-time min and max of each risk signal."""
    range_cols = {
        name: agg_fn(signal).over(_customer_window())
        for name, (agg_fn, signal) in _MIN_MAX_AGGREGATES.items()
    }
    return (
        _select_ledger_features(monthly_features)
        .withColumns(range_cols)
        .filter(col("month_key") == col("last_month"))
    )


def build_recent_master_rows(
    linked_loans: DataFrame, latest_df: DataFrame
) -> DataFrame:
    """Like :func:`build_latest_master_rows`, for recent loans, given :func:`latest_months` output.

    The risk score is still scaled over the months of all loans, but for older loans only the
    customer ids are shuffled. Both inputs are read several times.
    """
    borrowers = linked_loans.select("customer_id").distinct()
    ranges = _compute_global_ranges(
        borrowers.join(latest_df, "customer_id", "left").fillna(0)
    )
    joined = _join_months(
        linked_loans.filter(is_recent()), None, latest_df, monthly=False
    )
    return _with_derived_features(joined, ranges)


def select_latest_from_master(master: DataFrame) -> DataFrame:
    """Return each loan's latest row from a stored master table."""
    return master.filter(col("recency") == "latest")


def model_matrix(latest_rows: DataFrame) -> DataFrame:
    """Select loans with all 39 features and split them by issue date into ``train`` and ``test``.

    Ledger features are never null, so only loan features are checked for completeness.
    A random split would leak future data by training on loans issued after the test loans.
    """
    return latest_rows.filter(all_not_null(LOAN_FEATURES)).select(
        "loan_id",
        _split_name(),
        "issue_date",
        "default_flag",
        *MODEL_FEATURES,
        *LOAN_LABELS,
    )


def in_split(name: str) -> Column:
    return col("split_name") == name


def compute_class_balance(loan_features: DataFrame) -> DataFrame:
    """Compute each split's size, default rate, positive class weight and dropped loan count.

    Inclusion in the model matrix depends only on loan features, so the ledger is not read.
    """
    is_complete = all_not_null(LOAN_FEATURES)
    counts = loan_features.groupBy(_split_name()).agg(
        count_if(is_complete).alias("loans"),
        count_if(is_complete & (col("default_flag") == 1)).alias("defaults"),
        count_if(~is_complete).alias("dropped_loans"),
    )
    splits = create_literal_df(
        loan_features.sparkSession, zip(SPLITS), {"split_name": "string"}
    )
    return (
        splits.join(counts, "split_name", "left")
        .fillna(0)
        .select(
            "split_name",
            "loans",
            "defaults",
            try_divide("defaults", "loans").alias("default_rate"),
            try_divide(col("loans") - col("defaults"), "defaults").alias(
                "positive_weight"
            ),
            "dropped_loans",
        )
    )


def _split_name() -> Column:
    return when(is_recent(), "test").otherwise("train").alias("split_name")


def _customer_window() -> WindowSpec:
    return Window.partitionBy("customer_id")


def _select_ledger_features(monthly_features: DataFrame) -> DataFrame:
    last_month = F.max("month_key").over(_customer_window()).alias("last_month")
    return monthly_features.select(
        "customer_id", "month_key", *LEDGER_FEATURES, last_month
    )


def _compute_global_ranges(latest_df: DataFrame) -> Row:
    return latest_df.agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in _MIN_MAX_AGGREGATES.items())
    ).first()


def _join_months(
    loans: DataFrame, links: DataFrame | None, ledger_features: DataFrame, monthly: bool
) -> DataFrame:
    id_cols = ["loan_id", "customer_id"] if links is None else ["loan_id"]
    loans = loans.select(
        *id_cols, "issue_date", "default_flag", *LOAN_FEATURES, *LOAN_LABELS
    )
    return join_accounts(loans, links, ledger_features, monthly=monthly).fillna(
        0, subset=ledger_features.columns
    )


def _with_derived_features(joined: DataFrame, ranges: Row) -> DataFrame:
    recency = when(col("month_key") < col("last_month"), "earlier").otherwise("latest")
    derived = with_risk_score(joined, ranges).withColumns(
        {**interaction_features(), "recency": recency}
    )
    return conform_to_schema(derived, MASTER_SCHEMA, "the master table")
