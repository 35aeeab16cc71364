"""Queries that publish and validate the data mart."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.mart.checks import check_referential_integrity, find_size_violations
from creditloom.mart.dimensions import date_dimension, segment_dimension
from creditloom.plans.mart import (
    linked_borrowers,
    load_mart,
    load_views,
    release_revisions,
)
from creditloom.portfolio import Portfolio
from creditloom.sources.scratch import materialize, new_scratch_path


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the borrower dimension: cohort, region and ledger account for every cleaned loan."""
    portfolio = Portfolio(spark, data_dir)
    return linked_borrowers(portfolio, materialize(portfolio.loans))


def mart_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the nine mart tables and report row count, duplicate keys and amount per table."""
    return load_mart(
        spark, data_dir, out_dir or new_scratch_path(spark, "mart"), with_views=False
    )


def mart_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release tables and views before and after the loan revisions, and report the differences."""
    return release_revisions(
        spark, data_dir, out_dir or new_scratch_path(spark, "mart")
    )


def mart_views_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the four views over a newly published mart and report whether each is queryable."""
    return load_views(spark, data_dir, out_dir or new_scratch_path(spark, "mart"))


def fact_loans_type_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan values that exceed the mart's declared column sizes."""
    return find_size_violations(Portfolio(spark, data_dir).loan_features)


def mart_reference_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for mart rows whose foreign keys would have no match in the referenced table.

    Only keys are compared, so each table is replaced by the cheapest DataFrame with the same keys.
    """
    portfolio = Portfolio(spark, data_dir)
    loans = materialize(portfolio.loans.select("loan_id", "issue_date"))
    return check_referential_integrity(
        {
            "dim_customer": loans.join(portfolio.links, "loan_id"),
            "dim_date": date_dimension(spark),
            "dim_segment": segment_dimension(spark),
            "fact_loans": loans,
            "fact_features": portfolio.months,
            "fact_predictions": portfolio.predicted(loans),
            "fact_forecasts": portfolio.forecasts,
        }
    )
