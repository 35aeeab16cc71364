"""Queries for the performance, calibration and drift of third-party scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from creditloom.features.loans import is_recent
from creditloom.portfolio import Portfolio
from creditloom.risk import drift, evaluation
from creditloom.risk.scores import PREDICTION_FACT_SCHEMA, calibrate_scores
from creditloom.sources.scratch import materialize


def fact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's latest default probability and risk tier per recent resolved loan."""
    portfolio = Portfolio(spark, data_dir)
    return portfolio.predicted(portfolio.loans).select(*PREDICTION_FACT_SCHEMA)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's true and false positives at every score threshold."""
    return evaluation.roc_curve(_load_test_scores(spark, data_dir))


def roc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC, Gini, KS and top-quantile lifts on recent loans."""
    return evaluation.roc_metrics(materialize(_load_test_scores(spark, data_dir)))


def decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's default capture and lift by score decile on recent loans."""
    return evaluation.decile_table(_load_test_scores(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate recent scores with a per-model isotonic regression fitted on older loans."""
    scored = materialize(Portfolio(spark, data_dir).scored_outcomes)
    return calibrate_scores(scored).drop("default_flag")


def calibrated_decile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deciles of the calibrated probabilities, whose mean should match the default rate.

    Ties are broken by raw score. A model without older loans cannot be calibrated and has no
    deciles.
    """
    scored = materialize(Portfolio(spark, data_dir).scored_outcomes)
    score_columns = {"raw_score": col("score"), "score": col("calibrated_probability")}
    return evaluation.decile_table(
        calibrate_scores(scored).withColumns(score_columns), "raw_score"
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each model's scores per recent issue quarter."""
    return drift.score_drift(materialize(Portfolio(spark, data_dir).scored_outcomes))


def decile_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the champion's lift table from approximate cut-offs, usable as review thresholds."""
    required_columns = ("model_name", "default_probability", "default_flag")
    predictions = materialize(
        fact_predictions(spark, data_dir).select(*required_columns)
    )
    return evaluation.estimated_decile_table(predictions)


def roc_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC, Gini and KS per model and issue year."""
    scored = Portfolio(spark, data_dir).scored_outcomes
    scored_with_year = scored.withColumn("issue_year", year("issue_date"))
    return evaluation.estimated_separation(
        scored_with_year, ["model_name", "issue_year"]
    )


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Portfolio(spark, data_dir).scored_outcomes.filter(is_recent())
