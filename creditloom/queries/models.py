"""Queries for the production default model and the benchmark models trained here."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.cohorts import (
    customer_cohorts,
    draw_customers,
    with_loan_cohort,
)
from creditloom.features.master import (
    LOAN_FEATURES,
    build_latest_master_rows,
    model_matrix,
)
from creditloom.functions.numbers import MONEY, all_not_null
from creditloom.models import explain, studies
from creditloom.models.scoring import with_probability
from creditloom.portfolio import Portfolio
from creditloom.risk import drift
from creditloom.risk.migration import tier_migration
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize, new_scratch_path


def loan_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete resolved loan with the production tree model."""
    portfolio = Portfolio(spark, data_dir).prepare("forest", "matrix")
    return with_probability(portfolio.matrix, portfolio.forest).select(
        "loan_id",
        "split_name",
        "default_flag",
        "log_odds",
        "default_probability",
        "risk_tier",
    )


def risk_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly risk tier transitions of loans and exposure under the production model."""
    portfolio = Portfolio(spark, data_dir).prepare("forest", "master")
    complete_rows = portfolio.master.filter(all_not_null(["month_key", *LOAN_FEATURES]))
    scored = with_probability(complete_rows, portfolio.forest)
    return tier_migration(
        scored.withColumn("loan_amnt", scored["loan_amnt"].cast(MONEY))
    )


def loan_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test loan's score into exact Shapley values for the 39 features."""
    portfolio = Portfolio(spark, data_dir)
    return explain.explode_attributions(portfolio.explained, portfolio.forest)


def loan_reason_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each test loan's top three reason codes to CSV and read them back."""
    out_dir = out_dir or new_scratch_path(spark, "reasons")
    reason_codes = explain.loan_reason_codes(Portfolio(spark, data_dir).explained)
    explain.REASON_CODES.write(reason_codes, out_dir)
    return explain.REASON_CODES.read(spark, out_dir)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the production model's features by contribution and by split gain."""
    portfolio = Portfolio(spark, data_dir)
    return explain.feature_importance(portfolio.explained, portfolio.trees)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift from the training baseline per test year."""
    return drift.feature_drift(Portfolio(spark, data_dir).matrix)


def default_model_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a logistic model, save its coefficients and score the test loans."""
    out_dir = out_dir or new_scratch_path(spark, "logistic")
    return studies.run_logistic_model(Portfolio(spark, data_dir).matrix, out_dir)


def default_model_monotone(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the test loans using a logistic model with monotonic constraints.

    Higher distress or withdrawals never lower the predicted risk.
    """
    out_dir = out_dir or new_scratch_path(spark, "monotone")
    return studies.run_logistic_model(
        Portfolio(spark, data_dir).matrix, out_dir, monotone=True
    )


def quarterly_retrain(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the performance and score drift of a model retrained before each test quarter."""
    out_dir = out_dir or new_scratch_path(spark, "quarterly")
    return studies.replay_quarterly_retraining(
        Portfolio(spark, data_dir).matrix, out_dir
    )


def link_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictive gain from ledger features under actual links and cohort matching."""
    portfolio = Portfolio(spark, data_dir)

    def build_cohort_matrix() -> DataFrame:
        loans, customers = run_concurrently(
            spark,
            lambda: with_loan_cohort(portfolio.loan_features),
            lambda: customer_cohorts(portfolio.monthly_features),
        )
        links = materialize(
            draw_customers(loans.select("loan_id", "cohort"), customers)
        )
        latest_rows = build_latest_master_rows(
            portfolio.loan_features, links, portfolio.monthly_features
        )
        return model_matrix(latest_rows)

    linked_matrix, cohort_matrix = run_concurrently(
        spark, lambda: portfolio.matrix, build_cohort_matrix
    )
    return studies.compare_link_methods(linked_matrix, cohort_matrix)
