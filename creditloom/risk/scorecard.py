"""Borrower scorecard and risk metrics at segment and portfolio level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, desc, least, lit

from creditloom.features.loans import with_segment
from creditloom.features.master import join_accounts
from creditloom.functions.bands import assign_band, income_band
from creditloom.functions.numbers import (
    EPSILON,
    MONEY,
    is_true,
    money_mean,
    money_sum,
    zero_if_null,
    percent,
)
from creditloom.sources.schemas import Schema
from creditloom.sources.scratch import materialize

PROBABILITY_WEIGHT = 0.60
BEHAVIOR_WEIGHT = 0.40
WATCHLIST_PROBABILITY = 0.60
WATCHLIST_DISTRESS_MONTHS = 3

# Map the lower bound of each band to its label.
COMPOSITE_TIERS = {0.25: "Medium", 0.45: "High", 0.60: "Watch"}
CONCENTRATION_FLAGS = {10: "ELEVATED CONCENTRATION", 15: "CONCENTRATION RISK"}
SEGMENT_LABELS = {0.20: "Moderate Risk", 0.35: "High Risk", 0.50: "Critical"}

RISK_GROUP = ("grade_bucket", "region", "income_band")

SEGMENT_RISK_SCHEMA: Schema = {
    **dict.fromkeys((*RISK_GROUP, "segment_id"), "string"),
    "total_loans": "bigint",
    "actual_defaults": "bigint",
    "at_risk_loans": "bigint",
    "watchlist_loans": "bigint",
    "total_exposure": MONEY,
    "avg_loan_size": "double",
    "par_value": MONEY,
    "avg_default_probability": "double",
    "actual_default_rate_pct": "double",
    "avg_behavioral_stress_score": "double",
    "avg_dti": "double",
    "avg_fico": "double",
    "avg_interest_burden": "double",
    "book_concentration_pct": "double",
    "par_concentration_pct": "double",
    "concentration_flag": "string",
    "segment_risk_label": "string",
    "at_risk_rate_pct": "double",
}


def composite_score(behavior_risk: Column) -> Column:
    return (
        PROBABILITY_WEIGHT * col("default_probability")
        + BEHAVIOR_WEIGHT * behavior_risk
    )


def composite_tier(behavior_risk: Column) -> Column:
    return assign_band(composite_score(behavior_risk), "Low", COMPOSITE_TIERS, EPSILON)


def assess_loan_risk(
    loans: DataFrame, links: DataFrame | None, profiles: DataFrame
) -> DataFrame:
    """Join scored loans to borrower behaviour profiles and add a composite score, tier and flags.

    A loan without ledger behaviour has a ``behavior_risk`` of 0, so its score depends only on the
    default probability.
    """
    behavior_risk = col("behavior_risk")
    on_watchlist = (col("default_probability") >= WATCHLIST_PROBABILITY) & (
        col("avg_distress_duration") >= WATCHLIST_DISTRESS_MONTHS
    )
    return (
        join_accounts(loans, links, profiles)
        .withColumn(
            "behavior_risk", least(zero_if_null("avg_behavioral_risk_score"), lit(1.0))
        )
        .withColumns(
            {
                "behavioral_stress_score": F.round(100 * behavior_risk, 2),
                "composite_risk_score": F.round(composite_score(behavior_risk), 6),
                "composite_risk_tier": composite_tier(behavior_risk),
                "watchlist_flag": is_true(on_watchlist),
            }
        )
        .withColumn(
            "portfolio_at_risk_flag", col("composite_risk_tier").isin("High", "Watch")
        )
    )


def build_scorecard(assessed_loans: DataFrame) -> DataFrame:
    """Select the credit team's scorecard columns for each assessed loan."""
    return assessed_loans.select(
        "loan_id",
        "prediction_month",
        "grade",
        "grade_encoded",
        "loan_amnt",
        "int_rate",
        "installment",
        "dti",
        "annual_inc",
        "term_months",
        "fico_mid",
        "loan_to_income",
        "interest_burden",
        "revol_util",
        "has_pub_rec",
        "issue_year",
        "addr_state",
        "default_probability",
        col("risk_tier").alias("model_risk_tier"),
        col("default_flag").alias("actual_outcome"),
        "avg_withdrawal_deposit_ratio",
        "avg_distress_duration",
        "avg_balance_volatility",
        "overdraft_frequency",
        "total_overdraft_months",
        "avg_closing_balance",
        "avg_cashout_proportion",
        "behavioral_stress_score",
        "composite_risk_score",
        "composite_risk_tier",
        "watchlist_flag",
        "portfolio_at_risk_flag",
    )


def segment_risk(assessed_loans: DataFrame) -> DataFrame:
    """Aggregate risk and concentration by grade bucket, region and income band, highest risk first.

    The input must have a ``region`` column. Total exposure is computed from the aggregates to avoid
    a second scan of the loans.
    """
    at_risk = col("portfolio_at_risk_flag")
    segment_metrics = materialize(
        with_segment(assessed_loans)
        .withColumn("income_band", income_band("annual_inc"))
        .groupBy(*RISK_GROUP, "segment_id")
        .agg(
            count("*").alias("total_loans"),
            F.sum("default_flag").alias("actual_defaults"),
            count_if(at_risk).alias("at_risk_loans"),
            count_if("watchlist_flag").alias("watchlist_loans"),
            money_sum("loan_amnt").alias("total_exposure"),
            money_mean("loan_amnt").alias("avg_loan_size"),
            money_sum("loan_amnt", at_risk).alias("par_value"),
            avg("default_probability").alias("avg_default_probability"),
            avg("behavioral_stress_score").alias("avg_behavioral_stress_score"),
            avg("dti").alias("avg_dti"),
            avg("fico_mid").alias("avg_fico"),
            avg("interest_burden").alias("avg_interest_burden"),
        )
    )
    book_value = segment_metrics.agg(F.sum("total_exposure")).scalar()
    concentration_flag = assign_band(
        zero_if_null("par_concentration_pct"), "Normal", CONCENTRATION_FLAGS
    )
    return sort_by_risk_desc(
        segment_metrics.withColumns(
            {
                "actual_default_rate_pct": percent("actual_defaults", "total_loans"),
                "at_risk_rate_pct": percent("at_risk_loans", "total_loans"),
                "book_concentration_pct": percent("total_exposure", book_value),
                "par_concentration_pct": percent("par_value", book_value),
                "segment_risk_label": assign_band(
                    "avg_default_probability", "Low Risk", SEGMENT_LABELS
                ),
            }
        )
        .withColumn("concentration_flag", concentration_flag)
        .select(*SEGMENT_RISK_SCHEMA)
    )


def sort_by_risk_desc(segments: DataFrame) -> DataFrame:
    return segments.orderBy(desc("par_value"), desc("avg_default_probability"))


def portfolio_kpis(assessed_loans: DataFrame) -> DataFrame:
    """Aggregate the assessed loans into a single row of portfolio KPIs."""
    at_risk = col("portfolio_at_risk_flag")
    loan_count = count("*")
    default_count = zero_if_null(F.sum("default_flag"))
    book_value = money_sum("loan_amnt")
    par_value = money_sum("loan_amnt", at_risk)
    return assessed_loans.agg(
        loan_count.alias("total_loans"),
        book_value.alias("total_book_value"),
        default_count.alias("total_defaults"),
        percent(default_count, loan_count).alias("default_rate_pct"),
        avg("default_probability").alias("portfolio_avg_pd"),
        count_if(at_risk).alias("at_risk_loans"),
        par_value.alias("total_par_value"),
        percent(par_value, book_value).alias("par_pct"),
        count_if(col("composite_risk_tier") == "Watch").alias("watch_tier_loans"),
        count_if("watchlist_flag").alias("watchlist_loans"),
    )


def risk_heatmap(predictions: DataFrame) -> DataFrame:
    """Aggregate loan count, exposure and mean default probability by grade and state."""
    state = coalesce("addr_state", lit("Unknown")).alias("addr_state")
    return predictions.groupBy("grade", state).agg(
        count("*").alias("loans"),
        money_sum("loan_amnt").alias("exposure"),
        avg("default_probability").alias("avg_default_probability"),
    )
