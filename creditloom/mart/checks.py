"""Data-quality checks for the mart tables."""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from creditloom.features.loans import is_recent
from creditloom.functions.numbers import zero_if_null

# Column limits of the loan fact table in a relational database: length, and (precision, scale).
MAX_STRING_LENGTHS = {"grade": 2, "sub_grade": 3, "addr_state": 5}
DECIMAL_PRECISION_SCALE = {
    "loan_amnt": (12, 2),
    "int_rate": (6, 3),
    "installment": (10, 2),
    "annual_inc": (14, 2),
    "monthly_income": (12, 2),
    "dti": (8, 3),
    "fico_mid": (6, 1),
    "revol_util": (8, 3),
    "revol_bal": (14, 2),
    "loan_to_income": (10, 6),
    "interest_burden": (10, 6),
}


def find_size_violations(loan_fact: DataFrame) -> DataFrame:
    """Return one row per loan and column whose value exceeds the declared length or precision."""

    def flag_violation(column: str, problem: str, condition: Column) -> Column:
        violation = struct(
            lit(column).alias("column_name"), lit(problem).alias("problem")
        )
        return when(condition, violation)

    violations = [
        *(
            flag_violation(name, "too long", length(name) > size)
            for name, size in MAX_STRING_LENGTHS.items()
        ),
        *(
            flag_violation(
                name, "overflow", F.abs(name) >= _overflow_threshold(*precision_scale)
            )
            for name, precision_scale in DECIMAL_PRECISION_SCALE.items()
        ),
    ]
    return loan_fact.select("loan_id", inline(array_compact(array(*violations))))


def _overflow_threshold(precision: int, scale: int) -> Decimal:
    """Return the smallest magnitude that overflows ``DECIMAL(precision, scale)`` when rounded."""
    return Decimal(10) ** (precision - scale) - Decimal(5).scaleb(-scale - 1)


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan rows and distinct orphan values for each foreign key in the mart."""
    loans = tables["fact_loans"]
    linked_customers = tables["dim_customer"].filter(col("customer_id").isNotNull())
    foreign_keys = {
        "loan_month": (loans.select(col("issue_date").alias("month_key")), "dim_date"),
        "feature_month": (tables["fact_features"].select("month_key"), "dim_date"),
        "forecast_segment": (
            tables["fact_forecasts"].select("segment_id"),
            "dim_segment",
        ),
        "customer_features": (linked_customers.select("customer_id"), "fact_features"),
        "loan_prediction": (
            loans.filter(is_recent()).select("loan_id"),
            "fact_predictions",
        ),
    }
    results = [
        _count_orphans(name, child_df, tables[parent])
        for name, (child_df, parent) in foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, results)


def _count_orphans(
    check_name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Count child rows and keys with no parent, aggregating a union to avoid a skewed join."""
    (key_column,) = child_df.columns
    is_child = col("referring")
    key_counts = (
        child_df.withColumn("referring", lit(True))
        .unionByName(parent_df.select(key_column, lit(False).alias("referring")))
        .groupBy(key_column)
        .agg(count_if(is_child).alias("rows"), bool_and(is_child).alias("is_orphan"))
    )
    return key_counts.agg(
        lit(check_name).alias("check_name"),
        zero_if_null(F.sum("rows")).alias("checked_rows"),
        zero_if_null(F.sum(when(col("is_orphan"), col("rows")))).alias("orphan_rows"),
        count_if("is_orphan").alias("orphan_values"),
    )
