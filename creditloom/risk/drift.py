"""Score and feature drift relative to the training period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, rint, signum, trunc, when, year

from creditloom.features.loans import is_recent
from creditloom.features.master import MODEL_FEATURES
from creditloom.operators.stability import population_stability_index

# Round features before binning so floating-point noise cannot split equal values across bins.
BINNING_DECIMALS = 6


def score_drift(scored: DataFrame) -> DataFrame:
    """Compute the population stability index of each model's scores per recent issue quarter."""
    quarter = when(is_recent(), trunc("issue_date", "quarter"))
    scores = scored.select("model_name", "score", quarter.alias("quarter_start"))
    return population_stability_index(
        scores, "model_name", "score", "quarter_start"
    ).withColumnsRenamed({"baseline_rows": "baseline_loans", "period_rows": "loans"})


def feature_drift(matrix: DataFrame) -> DataFrame:
    """Compute each model feature's mean and PSI per test year against the training baseline."""
    feature_values = matrix.withColumn(
        "issue_year", when(is_recent(), year("issue_date"))
    ).unpivot("issue_year", list(MODEL_FEATURES), "feature", "value")
    rounded = feature_values.withColumn(
        "value", _round_half_away_from_zero(col("value") * 10**BINNING_DECIMALS)
    )
    psi = population_stability_index(rounded, "feature", "value", "issue_year")

    means = feature_values.groupBy("feature", "issue_year").agg(
        avg("value").alias("year_mean")
    )
    train_means = means.filter(col("issue_year").isNull()).select(
        "feature", col("year_mean").alias("train_mean")
    )
    return (
        psi.join(means, ["feature", "issue_year"])
        .join(train_means, "feature")
        .withColumnRenamed("period_rows", "loans")
        .select("feature", "issue_year", "loans", "train_mean", "year_mean", "psi")
    )


def _round_half_away_from_zero(value: Column) -> Column:
    """Round half away from zero, avoiding the per-value string conversion in Spark's ``round``."""
    nearest_even = rint(value)
    is_half = F.abs(value - nearest_even) == 0.5
    return when(is_half, value + signum(value) / 2).otherwise(nearest_even)
