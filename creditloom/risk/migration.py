"""Migration of loans and exposure between risk tiers as borrower behaviour changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag

from creditloom.functions.numbers import money_sum

ENTRY_TIER = "New"


def tier_migration(scored_months: DataFrame) -> DataFrame:
    """Aggregate monthly transitions between risk tiers, including loans whose tier is unchanged.

    The input has one row per ``loan_id`` and ``month_key``, with ``loan_amnt``,
    ``default_probability`` and ``risk_tier``. ``from_tier`` is the tier in the loan's previous row,
    regardless of gaps between months, or ``ENTRY_TIER`` for its first row.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month_key")
    probability = col("default_probability")
    transitions = scored_months.select(
        "month_key",
        lag("risk_tier", default=ENTRY_TIER).over(loan_window).alias("from_tier"),
        col("risk_tier").alias("to_tier"),
        "loan_amnt",
        (probability - lag(probability).over(loan_window)).alias("change"),
    )
    loan_count = count("*")
    return transitions.groupBy("month_key", "from_tier", "to_tier").agg(
        loan_count.alias("loans"),
        money_sum("loan_amnt").alias("exposure"),
        (
            loan_count
            / F.sum(loan_count).over(Window.partitionBy("month_key", "from_tier"))
        ).alias("share"),
        avg("change").alias("mean_probability_change"),
    )
