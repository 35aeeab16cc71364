"""Queries over customer transaction behaviour in the ledger."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.ledger import CUSTOMER_MONTH_KEYS, active_customers
from creditloom.features.point_in_time import features_as_of
from creditloom.features.trends import TRENDS_SCHEMA, with_calendar_trends, with_trends
from creditloom.operators.quantiles import estimate_percentiles
from creditloom.portfolio import Portfolio
from creditloom.risk import anomalies
from creditloom.sources.tables import read_table


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated customer transactions with their timestamp and month."""
    return Portfolio(spark, data_dir).ledger


def customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's monthly flows, balances, volatility, ratios and stress flags."""
    return Portfolio(spark, data_dir).months


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and distress features over each customer's preceding active months."""
    return with_trends(Portfolio(spark, data_dir).months).select(
        *CUSTOMER_MONTH_KEYS, *TRENDS_SCHEMA
    )


def calendar_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend and distress features over calendar months, including inactive months."""
    monthly_df = with_calendar_trends(Portfolio(spark, data_dir).months)
    return monthly_df.select(*CUSTOMER_MONTH_KEYS, *TRENDS_SCHEMA, "active_months_6m")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan revision with the borrower's behaviour features known as of that time."""
    portfolio = Portfolio(spark, data_dir)
    revisions = portfolio.table("loan_revisions").select(
        "revision_id", "loan_id", "revised_at"
    )
    entries = read_table(spark, data_dir, "ledger_entries", received_at="timestamp_ntz")
    return features_as_of(revisions.distinct(), "revised_at", portfolio.links, entries)


def fact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all monthly features, with a risk score scaled over the whole ledger."""
    return Portfolio(spark, data_dir).behavior_fact


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one behaviour profile per customer."""
    return Portfolio(spark, data_dir).profiles


def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact means, standard deviations and percentiles used to flag anomalous months."""
    return anomalies.population_stats(Portfolio(spark, data_dir).behavior_fact)


def behavior_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer months with a withdrawal spike, sharp balance drop or high-risk profile."""
    anomalies_df = anomalies.anomalous_months(Portfolio(spark, data_dir).behavior_fact)
    return anomalies_df.select(*CUSTOMER_MONTH_KEYS, *anomalies.FINDINGS)


def personal_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare withdrawal ratios with a baseline of the customer's own six preceding months."""
    return anomalies.personal_baselines(Portfolio(spark, data_dir).months)


def anomaly_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the anomaly threshold percentiles from sketches, with at most 0.025% rank error."""
    fact_df = Portfolio(spark, data_dir).behavior_fact
    return estimate_percentiles(fact_df, anomalies.THRESHOLD_PERCENTILES)


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated active customers and their transactions by month, by quarter and overall."""
    return active_customers(Portfolio(spark, data_dir).ledger)
