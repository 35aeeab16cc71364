"""Behavioural risk scoring and per-customer behaviour profiles."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from creditloom.features.ledger import (
    MONTHLY_SUMMARY_SCHEMA,
    clean_ledger,
    build_monthly_summary,
    split_by_activity,
)
from creditloom.features.trends import TRENDS_SCHEMA, with_trends
from creditloom.functions.numbers import guarded_ratio, money_mean
from creditloom.sources.schemas import Schema

# Weight of each signal in the behavioural risk score.
RISK_WEIGHTS = {
    "distress_duration_6m": 0.30,
    "withdrawal_deposit_ratio": 0.25,
    "balance_vol_3m": 0.20,
    "overdraft_flag": 0.15,
    "cashout_proportion": 0.10,
}

# Monthly columns required to build a behaviour profile.
PROFILE_INPUTS = ("customer_id", *RISK_WEIGHTS, "closing_balance", "mean_balance")

MONTHLY_FEATURES_SCHEMA: Schema = {**MONTHLY_SUMMARY_SCHEMA, **TRENDS_SCHEMA}

BEHAVIOR_FACT_SCHEMA: Schema = {
    name: dtype
    for name, dtype in {
        **MONTHLY_FEATURES_SCHEMA,
        "behavioral_risk_score": "double",
    }.items()
    if name not in ("total_amount", "distress_flag")
}


def build_monthly_features(entries: DataFrame) -> DataFrame:
    """Build summary and trend features per customer-month from raw ledger entries."""
    splits = split_by_activity(entries)
    regular_df, hot_df = (
        with_trends(build_monthly_summary(clean_ledger(df))) for df in splits
    )
    return regular_df.unionByName(hot_df)


def risk_score(scale_fn: Callable[[str], Column]) -> Column:
    """Return the weighted sum of the signals, each scaled to [0, 1] by ``scale_fn``."""
    return sum(weight * scale_fn(signal) for signal, weight in RISK_WEIGHTS.items())


def compute_signal_ranges(df: DataFrame) -> Row:
    """Eagerly compute ``min_<signal>`` and ``max_<signal>`` in a single pass."""
    return df.agg(
        *(F.min(signal).alias(f"min_{signal}") for signal in RISK_WEIGHTS),
        *(F.max(signal).alias(f"max_{signal}") for signal in RISK_WEIGHTS),
    ).first()


def with_risk_score(df: DataFrame, ranges: Row) -> DataFrame:
    """Add ``behavioral_risk_score``, min-max scaling each signal with ``ranges``."""

    def min_max_scale(signal: str) -> Column:
        low = lit(ranges[f"min_{signal}"])
        high = lit(ranges[f"max_{signal}"])
        return guarded_ratio(col(signal) - low, high - low)

    return df.withColumn("behavioral_risk_score", risk_score(min_max_scale))


def behavior_fact(monthly_features: DataFrame) -> DataFrame:
    """Build the customer-month fact table, with risk scores scaled over the whole ledger.

    The input is read twice, so it should be stored or materialized.
    """
    scored = with_risk_score(monthly_features, compute_signal_ranges(monthly_features))
    return scored.select(*BEHAVIOR_FACT_SCHEMA)


def build_behavior_profiles(fact_df: DataFrame) -> DataFrame:
    """Aggregate to one row per customer, weighting each active month equally."""
    return fact_df.groupBy("customer_id").agg(
        avg("withdrawal_deposit_ratio").alias("avg_withdrawal_deposit_ratio"),
        avg("distress_duration_6m").alias("avg_distress_duration"),
        avg("balance_vol_3m").alias("avg_balance_volatility"),
        avg("overdraft_flag").alias("overdraft_frequency"),
        avg("cashout_proportion").alias("avg_cashout_proportion"),
        money_mean("closing_balance").alias("avg_closing_balance"),
        avg("mean_balance").alias("avg_mean_balance"),
        F.sum("overdraft_flag").alias("total_overdraft_months"),
        F.max("behavioral_risk_score").alias("max_behavioral_risk_score"),
        avg("behavioral_risk_score").alias("avg_behavioral_risk_score"),
        count("*").alias("months_on_book_txn"),
    )
