"""Queries for the loan book, its cohorts and the model training tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features import cohorts, master
from creditloom.features.loans import generate_surrogate_ids
from creditloom.features.trends import with_trends
from creditloom.operators.quantiles import estimate_percentiles
from creditloom.portfolio import Portfolio
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize


def loans_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resolved loans with their default label and parsed dates, percentages and grades."""
    return Portfolio(spark, data_dir).loans


def loan_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dense, deterministically shuffled borrower ID for every resolved loan."""
    return generate_surrogate_ids(Portfolio(spark, data_dir).table("loan_book"))


def loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affordability, leverage and credit-history features for every cleaned loan."""
    return Portfolio(spark, data_dir).loan_features


def loan_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to a cohort by income quartile and grade."""
    loans = Portfolio(spark, data_dir).loans.select(
        "loan_id", "annual_inc", "grade_encoded"
    )
    loans_with_cohort = cohorts.with_loan_cohort(materialize(loans))
    return loans_with_cohort.select("loan_id", "income_tier", "risk_tier", "cohort")


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ledger customer to a cohort by balance quartile and distress."""
    return cohorts.customer_cohorts(with_trends(Portfolio(spark, data_dir).months))


def cohort_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each loan to a ledger customer randomly sampled from the same cohort."""
    loans, customers = run_concurrently(
        spark,
        lambda: loan_cohorts(spark, data_dir).select("loan_id", "cohort"),
        lambda: customer_cohorts(spark, data_dir),
    )
    return cohorts.draw_customers(loans, customers)


def cohort_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income and balance quartiles, income cap and median utilisation from sketches."""
    portfolio = Portfolio(spark, data_dir)
    loan_percentiles = {
        "annual_inc": (*cohorts.QUARTILES, cohorts.INCOME_CAP_PERCENTILE),
        "revol_util": (50,),
    }
    funded_customers = cohorts.customer_means(with_trends(portfolio.months)).filter(
        col("mean_balance") > 0
    )
    return estimate_percentiles(portfolio.loans, loan_percentiles).unionByName(
        estimate_percentiles(funded_customers, {"mean_balance": cohorts.QUARTILES})
    )


def master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 39 model features for each loan and each of its customer's ledger months."""
    return Portfolio(spark, data_dir).master.drop(*master.LOAN_LABELS, "recency")


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of model features per complete loan, with a time-based train/test split."""
    return Portfolio(spark, data_dir).matrix.drop(*master.LOAN_LABELS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, default rate, class weight and dropped loans of the train and test sets."""
    return master.compute_class_balance(Portfolio(spark, data_dir).loan_features)
