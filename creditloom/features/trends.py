"""Trend and distress features from a customer's earlier months.

The windows run over monthly summaries, so a customer's partition holds one row per month
regardless of transaction volume.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, month, when, year

from creditloom.functions.numbers import clip, guarded_ratio, zero_if_null, as_double
from creditloom.sources.schemas import Schema

DISTRESS_MONTHS = 6
CHANGE_LIMIT = 10.0

TRENDS_SCHEMA: Schema = {
    "balance_vol_3m": "double",
    "balance_slope_3m": "double",
    "txn_count_lag1": "bigint",
    "mean_amount_mom_change": "double",
    "distress_duration_6m": "int",
}


def customer_history_window(keys: Sequence[str] = ("customer_id",)) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("month_key")


def with_trends(
    monthly_df: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add trend features over preceding active months, treating missing history as 0."""
    window = customer_history_window(keys)
    return monthly_df.withColumns(
        _trend_columns(
            back=lambda name, offset: zero_if_null(lag(name, offset).over(window)),
            recent=window.rowsBetween(1 - DISTRESS_MONTHS, Window.currentRow),
        )
    )


def with_calendar_trends(monthly_df: DataFrame) -> DataFrame:
    """Add trend features over calendar months, treating inactive months as 0.

    Range frames over the month number account for gaps, so no filler rows are needed.
    """
    window = Window.partitionBy("customer_id").orderBy("month_number")
    recent_window = window.rangeBetween(1 - DISTRESS_MONTHS, Window.currentRow)
    trends = _trend_columns(
        back=lambda name, offset: zero_if_null(
            F.max(name).over(window.rangeBetween(-offset, -offset))
        ),
        recent=recent_window,
    )
    return (
        monthly_df.withColumn(
            "month_number", year("month_key") * 12 + month("month_key")
        )
        .withColumns(
            {**trends, "active_months_6m": count("*").over(recent_window).cast("int")}
        )
        .drop("month_number")
    )


def _trend_columns(
    back: Callable[[str, int], Column], recent: WindowSpec
) -> dict[str, Column]:
    std_sum = col("std_balance") + back("std_balance", 1) + back("std_balance", 2)
    previous_mean = back("mean_amount", 1)
    mom_change = clip(
        guarded_ratio(col("mean_amount") - previous_mean, F.abs(previous_mean)),
        CHANGE_LIMIT,
    )
    return {
        "balance_vol_3m": std_sum / 3,
        "balance_slope_3m": as_double(
            col("closing_balance") - back("closing_balance", 2)
        )
        / 2,
        "txn_count_lag1": back("txn_count", 1),
        "mean_amount_mom_change": when(previous_mean == 0, 0.0).otherwise(mom_change),
        "distress_duration_6m": F.sum("distress_flag").over(recent).cast("int"),
    }
