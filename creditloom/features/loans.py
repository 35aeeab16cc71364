"""Cleaning, default labelling and loan-level features for resolved loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    month,
    xxhash64,
    year,
)

from creditloom.functions.bands import GRADES, grade_bucket
from creditloom.functions.numbers import (
    MONEY,
    all_not_null,
    finite_or_null,
    flag,
    guarded_ratio,
    as_double,
)
from creditloom.functions.text import (
    first_integer,
    parse_month,
    parse_percent,
    position_in,
)
from creditloom.operators.joins import broadcast_if_small
from creditloom.operators.quantiles import exact_percentiles
from creditloom.operators.ranking import deduplicate_by_key, with_positions
from creditloom.settings import LAST_TRAIN_YEAR, SEED
from creditloom.sources.schemas import LOAN_TERMS_SCHEMA, Schema

# Statuses of loans whose outcome is known.
DEFAULTED_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
)
REPAID_STATUSES = ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid")

REQUIRED_LOAN_COLUMNS = ("loan_amnt", "annual_inc", "grade", "issue_date")
HIGH_UTILISATION_PCT = 75

CLEAN_LOANS_SCHEMA: Schema = {
    "loan_id": "bigint",
    **{name: dtype for name, dtype in LOAN_TERMS_SCHEMA.items() if name != "issue_d"},
    "int_rate": "double",
    "revol_util": "double",
    "default_flag": "int",
    "issue_date": "date",
    "issue_year": "int",
    "issue_month": "int",
    "grade_encoded": "int",
}

LOAN_FACT_SCHEMA: Schema = {
    "loan_id": "bigint",
    "loan_amnt": MONEY,
    "term_months": "int",
    "int_rate": "double",
    "installment": MONEY,
    "grade": "string",
    "grade_encoded": "int",
    "sub_grade": "string",
    "annual_inc": MONEY,
    "monthly_income": "double",
    "loan_status": "string",
    "default_flag": "int",
    "dti": "double",
    "issue_date": "date",
    "issue_year": "int",
    "issue_month": "int",
    "addr_state": "string",
    "fico_mid": "double",
    "open_acc": "int",
    "pub_rec": "int",
    "has_pub_rec": "int",
    "revol_util": "double",
    "revol_bal": MONEY,
    "high_revol_util_flag": "int",
    "loan_to_income": "double",
    "interest_burden": "double",
}


def is_resolved() -> Column:
    """Match defaulted or repaid loans. Active loans have no label yet and are always excluded."""
    return col("loan_status").isin(*DEFAULTED_STATUSES, *REPAID_STATUSES)


def is_recent() -> Column:
    """Match loans issued after the training period."""
    return col("issue_date") > lit(f"{LAST_TRAIN_YEAR}-12-31").cast("date")


def parse_loans(book: DataFrame, *keep: str) -> DataFrame:
    """Parse label, date, percentages and grade of resolved, complete loans, keeping duplicates."""
    parsed = book.filter(is_resolved()).withColumns(
        {
            **{name: parse_percent(name) for name in ("int_rate", "revol_util")},
            **{
                name: finite_or_null(name)
                for name in ("dti", "fico_range_low", "fico_range_high")
            },
            "default_flag": flag(col("loan_status").isin(*DEFAULTED_STATUSES)),
            "issue_date": parse_month("issue_d"),
            "grade_encoded": position_in("grade", GRADES),
        }
    )
    return (
        parsed.filter(all_not_null(REQUIRED_LOAN_COLUMNS))
        .withColumns(
            {"issue_year": year("issue_date"), "issue_month": month("issue_date")}
        )
        .select(*CLEAN_LOANS_SCHEMA, *keep)
    )


def clean_loans(book: DataFrame) -> DataFrame:
    """Deduplicate and parse resolved loans, assuming rows that share an id are identical."""
    return parse_loans(deduplicate_by_key(book.filter(is_resolved()), "loan_id"))


def generate_surrogate_ids(book: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each resolved loan a dense borrower id, e.g. ``C00000042``, in seeded hash order."""
    loan_ids = book.filter(is_resolved()).select("loan_id").distinct()
    numbered = with_positions(
        loan_ids, order=[xxhash64(lit(seed), "loan_id"), "loan_id"]
    )
    return numbered.select(
        "loan_id", format_string("C%08d", "position").alias("surrogate_id")
    )


def affordability_features() -> dict[str, Column]:
    """Return the leverage and payment burden expressions shared by training and serving."""
    return {
        "loan_to_income": guarded_ratio("loan_amnt", "annual_inc"),
        "interest_burden": guarded_ratio("installment", as_double("annual_inc") / 12),
    }


def credit_flags() -> dict[str, Column]:
    """Return the credit history risk flags shared by training and serving."""
    return {
        "high_revol_util_flag": flag(col("revol_util") > HIGH_UTILISATION_PCT),
        "has_pub_rec": flag(col("pub_rec") > 0),
    }


def loan_ratios(loans: DataFrame, *keep: str) -> DataFrame:
    """Compute row-level loan features without imputing null utilisation."""
    return loans.withColumns(
        {
            "term_months": first_integer("term"),
            "monthly_income": as_double("annual_inc") / 12,
            "fico_mid": (col("fico_range_low") + col("fico_range_high")) / 2,
            **affordability_features(),
            **credit_flags(),
        }
    ).select(*LOAN_FACT_SCHEMA, *keep)


def loan_features(loans: DataFrame, *keep: str) -> DataFrame:
    """Compute all loan features, imputing null utilisation with the exact median.

    The loans are read several times, so they should be stored or materialized.
    """
    (median,) = exact_percentiles(loans, {"revol_util": [50]})["revol_util"].values
    imputed = loans.withColumn("revol_util", coalesce("revol_util", lit(median)))
    return loan_ratios(imputed, *keep)


def with_region(loans: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Add ``region`` from the state lookup, defaulting to ``Other`` for unmatched states."""
    return loans.join(broadcast_if_small(state_regions), "addr_state", "left").select(
        *loans.columns, coalesce("region_name", lit("Other")).alias("region")
    )


def with_segment(loans: DataFrame) -> DataFrame:
    """Add ``grade_bucket`` and ``segment_id`` to loans that have a grade and a region."""
    bucket = grade_bucket("grade")
    return loans.withColumns(
        {"grade_bucket": bucket, "segment_id": concat_ws("_", bucket, "region")}
    )
