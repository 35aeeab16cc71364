"""Queries over new loan applications."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import applications
from creditloom.models import explain
from creditloom.models.scoring import NUM_APPLICATION_REASONS
from creditloom.plans.scoring import run_application_scoring
from creditloom.portfolio import Portfolio
from creditloom.sources.scratch import new_scratch_path
from creditloom.sources.tables import read_table, table_path


def application_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's validation status and its failed and defaulted fields."""
    checked_df = _load_checked_applications(spark, data_dir)
    return checked_df.select(
        "application_id", "is_valid", "failed_fields", "defaulted_fields"
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 39 model features for each valid application."""
    return applications.serving_features(
        _load_checked_applications(spark, data_dir).filter("is_valid")
    )


def application_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid application's key ratios and the warnings they trigger."""
    return applications.application_warnings(
        _load_checked_applications(spark, data_dir).filter("is_valid")
    )


def application_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features with the largest impact on each valid application's score."""
    forest = Portfolio(spark, data_dir).forest
    contributions_df = explain.with_contributions(
        application_features(spark, data_dir), forest
    )
    return explain.application_reason_codes(contributions_df, NUM_APPLICATION_REASONS)


def application_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the probability, tier, reasons and warnings for each valid application."""
    return run_application_scoring(
        read_table(spark, data_dir, "loan_applications"),
        table_path(data_dir, "serving_trees"),
        out_dir or new_scratch_path(spark, "applications"),
    ).drop("raw_score", "recommended_action")


def _load_checked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return applications.check_applications(
        read_table(spark, data_dir, "loan_applications")
    )
