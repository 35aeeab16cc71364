"""Latest default probabilities per loan and scoring model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from creditloom.features.loans import is_recent
from creditloom.functions.bands import risk_tier
from creditloom.functions.numbers import EPSILON, MONEY
from creditloom.operators.isotonic import apply_isotonic, fit_isotonic
from creditloom.settings import CHAMPION_MODEL
from creditloom.sources.schemas import Schema

PREDICTION_FACT_SCHEMA: Schema = {
    "loan_id": "bigint",
    "prediction_month": "date",
    "loan_amnt": MONEY,
    "grade": "string",
    "addr_state": "string",
    "default_flag": "int",
    "default_probability": "double",
    "risk_tier": "string",
    "model_name": "string",
}


def get_latest_scores(
    scores: DataFrame, key: Sequence[str] = ("loan_id", "model_name")
) -> DataFrame:
    """Return the latest score in [0, 1] per key, breaking ties by highest score."""
    return (
        scores.filter(col("score").between(0, 1))
        .groupBy(*key)
        .agg(F.max(struct("scored_at", "score")).alias("winner"))
        .select(*key, "winner.*")
    )


def scored_outcomes(loans: DataFrame, scores: DataFrame) -> DataFrame:
    """Join the latest score per loan and model to the loan's issue date and outcome."""
    outcomes = loans.select("loan_id", "issue_date", "default_flag")
    return get_latest_scores(scores).drop("scored_at").join(outcomes, "loan_id")


def predicted_loans(
    loans: DataFrame, scores: DataFrame, model_name: str = CHAMPION_MODEL
) -> DataFrame:
    """Return recent loans scored by the model, with default probability and risk tier added."""
    # Group by loan_id only, so the join reuses the partitioning of both sides.
    latest_scores = get_latest_scores(
        scores.filter(col("model_name") == model_name), ["loan_id"]
    )
    return (
        loans.filter(is_recent())
        .join(
            latest_scores.withColumnRenamed("score", "default_probability"), "loan_id"
        )
        .withColumns({"model_name": lit(model_name), **prediction_labels()})
    )


def prediction_labels() -> dict[str, Column]:
    return {
        "prediction_month": col("issue_date"),
        "risk_tier": risk_tier("default_probability"),
    }


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """Calibrate recent scores with a per-model isotonic regression fitted on older loans.

    ``scored`` is the output of :func:`scored_outcomes` and is read twice.
    """
    isotonic_blocks = fit_isotonic(
        scored.filter(~is_recent()), "model_name", "score", "default_flag"
    )
    recent_scores = scored.filter(is_recent()).select(
        "model_name", "loan_id", "score", "default_flag"
    )
    calibrated = apply_isotonic(
        recent_scores, isotonic_blocks, "model_name", "score", "calibrated_probability"
    )
    return calibrated.withColumn(
        "risk_tier", risk_tier("calibrated_probability", EPSILON)
    )
