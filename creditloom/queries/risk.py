"""Risk queries for the scored loan book."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.mart.commentary import build_commentary
from creditloom.portfolio import Portfolio
from creditloom.risk import anomalies, scorecard, stress
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize


def risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score borrowers on default probability and ledger behaviour, with risk tiers and flags."""
    portfolio = Portfolio(spark, data_dir).prepare("loan_features", "profiles")
    return scorecard.build_scorecard(portfolio.assessed(portfolio.loan_features))


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk and concentration by grade bucket, region and income band."""
    portfolio = Portfolio(spark, data_dir)
    return portfolio.segment_risk(portfolio.table("loan_book"))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scored book's size, defaults, mean PD, portfolio at risk and watchlist."""
    portfolio = Portfolio(spark, data_dir)
    return scorecard.portfolio_kpis(portfolio.assessed(portfolio.loans))


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean default probability by loan grade and state."""
    portfolio = Portfolio(spark, data_dir)
    return scorecard.risk_heatmap(portfolio.predicted(portfolio.loans))


def rate_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unaffordable loans under rate changes of -2 to +5 percentage points."""
    portfolio = Portfolio(spark, data_dir)
    return stress.rate_stress(portfolio.predicted(portfolio.loan_ratios))


def watch_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans that enter the Watch tier under slowdown scenarios of 0 to 50%."""
    portfolio = Portfolio(spark, data_dir)
    return stress.watch_stress(portfolio.assessed(portfolio.loans))


def anomaly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for anomalous ledger months joined to scored loans, highest priority first."""
    portfolio = Portfolio(spark, data_dir)
    loans = portfolio.predicted(portfolio.loan_ratios)
    alerts = anomalies.alerts(_detect_anomalies(portfolio), loans, portfolio.links)
    return anomalies.most_urgent_first(alerts)


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts, flagged borrowers, exposure and flag rate by anomaly type."""
    portfolio = Portfolio(spark, data_dir)
    required_columns = ("loan_id", "loan_amnt", "default_probability")
    anomalous_months, loans = run_concurrently(
        spark,
        lambda: _detect_anomalies(portfolio),
        lambda: materialize(
            portfolio.predicted(portfolio.loans).select(*required_columns)
        ),
    )
    return anomalies.summarise_alerts(
        anomalies.tie_to_loans(anomalous_months, loans, portfolio.links), loans
    )


def portfolio_commentary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate text commentary on risk, concentration, cash-flow outlook and forecast accuracy."""
    forecasts = Portfolio(spark, data_dir).forecasts
    return build_commentary(
        segment_risk(spark, data_dir), forecasts, "the affiliates' books"
    )


def _detect_anomalies(portfolio: Portfolio) -> DataFrame:
    return anomalies.anomalous_months(portfolio.behavior_fact)
