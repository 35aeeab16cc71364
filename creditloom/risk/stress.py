"""Stress tests for the scored loan book.

Scenarios are exploded per loan and partially aggregated within the same task, so each test
shuffles one row per task and scenario, regardless of the number of loans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
)

from creditloom.functions.numbers import money_sum, percent, as_double
from creditloom.risk.scorecard import composite_tier
from creditloom.settings import AFFORDABILITY_LIMIT

RATE_CHANGES_BP = range(-200, 501, 25)
SLOWDOWNS_PCT = range(0, 51, 5)


def rate_stress(
    loans: DataFrame, changes_bp: Sequence[int] = RATE_CHANGES_BP
) -> DataFrame:
    """Count loans whose re-amortised payment is unaffordable under each interest rate change."""
    eligible_loans = loans.filter(
        col("int_rate").isNotNull() & (col("term_months") > 0) & (col("annual_inc") > 0)
    ).withColumn("breaches_now", _is_unaffordable(lit(0)))
    is_breach = col("breaches")
    return (
        _explode_scenarios(eligible_loans, "rate_change_bp", changes_bp)
        .withColumn("breaches", _is_unaffordable(col("rate_change_bp")))
        .groupBy("rate_change_bp")
        .agg(
            count("loan_id").alias("loans"),
            count_if(is_breach).alias("breaching_loans"),
            money_sum("loan_amnt", is_breach).alias("breaching_exposure"),
            percent(count_if(is_breach), count("loan_id")).alias("breach_pct"),
            (count_if(is_breach) - count_if("breaches_now")).alias("added_breaches"),
        )
    )


def watch_stress(
    assessed_loans: DataFrame, shocks_pct: Sequence[int] = SLOWDOWNS_PCT
) -> DataFrame:
    """Count Watch-tier loans per slowdown scenario, scaling behavioural risk up by the shock."""
    stressed_risk = least(col("behavior_risk") * (1 + col("shock_pct") / 100), lit(1.0))
    in_watch_tier = composite_tier(stressed_risk) == "Watch"
    enters_watch_tier = in_watch_tier & (col("composite_risk_tier") != "Watch")
    return (
        _explode_scenarios(assessed_loans, "shock_pct", shocks_pct)
        .groupBy("shock_pct")
        .agg(
            count("loan_id").alias("loans"),
            count_if(in_watch_tier).alias("watch_loans"),
            count_if(enters_watch_tier).alias("added_watch_loans"),
            money_sum("loan_amnt", enters_watch_tier).alias("added_exposure"),
        )
    )


def _explode_scenarios(
    loans: DataFrame, column_name: str, values: Sequence[int]
) -> DataFrame:
    """Return one row per loan and scenario.

    A null placeholder row is added per scenario so every scenario appears even for empty input.
    """
    scenario = explode(lit(sorted(set(values)))).alias(column_name)
    placeholder_rows = loans.sparkSession.sql("select 1").select(scenario)
    return loans.select("*", scenario).unionByName(
        placeholder_rows, allowMissingColumns=True
    )


def _is_unaffordable(change_bp: Column) -> Column:
    principal = as_double("loan_amnt")
    term_months = col("term_months")
    monthly_rate = greatest((col("int_rate") + change_bp / 100) / 1200, lit(0.0))
    payment = try_divide(
        principal * monthly_rate, 1 - F.pow(1 + monthly_rate, -term_months)
    )
    return (
        coalesce(payment, principal / term_months)
        > AFFORDABILITY_LIMIT * as_double("annual_inc") / 12
    )
