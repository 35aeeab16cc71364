"""Reports on saved forecasts from affiliates or the forecast stage.

A series is one segment of a book. After deduplication it has one row per month, so window
partitions by series stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from creditloom.errors import InputError
from creditloom.forecasting.accuracy import (
    ACCURACY_METRICS_SCHEMA,
    percent_error,
    with_accuracy_metrics,
)
from creditloom.functions.numbers import MONEY, money_mean, money_sum, zero_if_null
from creditloom.functions.text import currency_text
from creditloom.operators.ranking import with_positions
from creditloom.sources.schemas import SOURCE_SCHEMAS, conform_to_schema

SERIES_KEYS = ("book_id", "segment_id")
INTERNAL_BOOK_ID = 0

RECENT_MONTHS = 6
WORST_MONTHS = 5
NAMED_SEGMENTS = 3


def deduplicate_forecasts(raw_forecasts: DataFrame) -> DataFrame:
    """Keep one row per series and month. The reports in this module expect deduplicated input."""
    return raw_forecasts.dropDuplicates([*SERIES_KEYS, "month_key"])


def to_internal_book(segment_forecasts: DataFrame) -> DataFrame:
    """Convert the lender's own segment forecasts to one book in the affiliate forecast schema."""
    book = segment_forecasts.withColumn("book_id", lit(INTERNAL_BOOK_ID))
    return conform_to_schema(
        book, SOURCE_SCHEMAS["affiliate_forecasts"], "the forecasts"
    )


def forecast_fact(forecasts: DataFrame) -> DataFrame:
    """Add per-series backtest and benchmark metrics, computed over history, to every row."""
    with_metrics = with_accuracy_metrics(
        forecasts, SERIES_KEYS, is_step=~col("is_forecast")
    )
    return with_metrics.select(*forecasts.columns, *ACCURACY_METRICS_SCHEMA)


def compute_series_metrics(forecasts: DataFrame) -> DataFrame:
    """Return one row of accuracy metrics per series."""
    return (
        forecast_fact(forecasts)
        .select(*SERIES_KEYS, *ACCURACY_METRICS_SCHEMA)
        .dropDuplicates(list(SERIES_KEYS))
    )


def build_segment_report(fact: DataFrame, segment_id: str | None = None) -> DataFrame:
    """Report each series' last six months, forecast and outlook, optionally for one segment."""
    if segment_id is not None:
        fact = fact.filter(col("segment_id") == segment_id)
    window = Window.partitionBy(*SERIES_KEYS)
    recency = row_number().over(window.orderBy("is_forecast", desc("month_key")))
    horizon_cash_flow = when(col("is_forecast"), col("forecasted_cash_flow"))
    horizon_total = zero_if_null(F.sum(horizon_cash_flow).over(window)).cast(MONEY)
    return (
        fact.withColumns({"recency": recency, "horizon_total": horizon_total})
        .filter(col("is_forecast") | (col("recency") <= RECENT_MONTHS))
        .select(
            *SERIES_KEYS,
            "month_key",
            "is_forecast",
            "actual_cash_flow",
            "forecasted_cash_flow",
            "lower_bound",
            "upper_bound",
            when(~col("is_forecast"), percent_error("forecasted_cash_flow")).alias(
                "error_pct"
            ),
            "horizon_total",
            when(col("horizon_total") > 0, "Surplus")
            .otherwise("Net outflow")
            .alias("outlook"),
            "model_mape",
            "benchmark_mape",
            "lift_pp",
            "n_validation_steps",
        )
    )


def require_forecasts(raw_forecasts: DataFrame) -> None:
    """Raise ``InputError`` on empty input, as an empty report would look like an inactive book."""
    if raw_forecasts.isEmpty():
        raise InputError(
            "no forecasts are stored; run the forecast stage or load a delivery"
        )


def fit_quality(forecasts: DataFrame) -> DataFrame:
    """Compute in-sample error metrics for each series."""
    error = col("actual_cash_flow") - col("forecasted_cash_flow")
    return (
        forecasts.filter(~col("is_forecast"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").cast("int").alias("history_months"),
            money_mean(F.abs(error)).alias("mae"),
            avg(F.abs(percent_error("forecasted_cash_flow"))).alias("mape"),
            money_mean(error).alias("bias"),
            count_if(error <= 0).cast("int").alias("over_count"),
            count_if(error > 0).cast("int").alias("under_count"),
        )
    )


def worst_fit_months(forecasts: DataFrame, count: int = WORST_MONTHS) -> DataFrame:
    """Return each series' historical months with the largest absolute percentage errors."""
    actual = col("actual_cash_flow")
    fitted = col("forecasted_cash_flow")
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.abs("error_pct").desc(), "month_key"
    )
    return (
        forecasts.filter(~col("is_forecast") & actual.isNotNull() & fitted.isNotNull())
        .withColumn("error_pct", percent_error("forecasted_cash_flow"))
        .select(
            *SERIES_KEYS,
            row_number().over(rank_window).alias("error_rank"),
            "month_key",
            actual,
            fitted,
            "error_pct",
            when(actual > fitted, "Under").otherwise("Over").alias("direction"),
        )
        .filter(col("error_rank") <= count)
    )


def portfolio_forecast(forecasts: DataFrame) -> DataFrame:
    """Rank each book's series by total forecast cash flow and label them surplus or deficit."""
    cash_flow_col = "forecasted_cash_flow"
    series_totals = (
        forecast_fact(forecasts)
        .filter("is_forecast")
        .groupBy(*SERIES_KEYS, "model_mape", "benchmark_mape")
        .agg(
            money_sum(cash_flow_col).alias("total_forecast"),
            money_mean(cash_flow_col).alias("avg_monthly"),
            F.min(cash_flow_col).alias("min_monthly"),
            F.max(cash_flow_col).alias("max_monthly"),
        )
    )
    return with_positions(
        series_totals, [desc("total_forecast"), "segment_id"], ["book_id"]
    ).select(
        *SERIES_KEYS,
        "total_forecast",
        "avg_monthly",
        "min_monthly",
        "max_monthly",
        when(col("total_forecast") > 0, "Surplus").otherwise("Deficit").alias("status"),
        (col("position") + 1).cast("int").alias("segment_rank"),
        "model_mape",
        "benchmark_mape",
    )


def portfolio_totals(forecasts: DataFrame) -> DataFrame:
    """Return each book's forecast total, surplus/deficit counts, and top and bottom segments."""
    total = col("total_forecast")
    segments = (
        forecasts.filter("is_forecast")
        .groupBy(*SERIES_KEYS)
        .agg(money_sum("forecasted_cash_flow").alias("total_forecast"))
    )

    def list_top_segments(order: Column, output_col: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("book_id").orderBy(order, "segment_id")
        )
        sorted_segments = sort_array(collect_list(struct("place", "segment_id")))
        return (
            segments.withColumn("place", rank)
            .filter(col("place") <= NAMED_SEGMENTS)
            .groupBy("book_id")
            .agg(array_join(sorted_segments["segment_id"], ",").alias(output_col))
        )

    return (
        segments.groupBy("book_id")
        .agg(
            money_sum(total).alias("portfolio_total"),
            currency_text(money_sum(total)).alias("total_text"),
            count_if(total > 0).cast("int").alias("surplus_segments"),
            count_if(total <= 0).cast("int").alias("deficit_segments"),
        )
        .join(list_top_segments(total.desc(), "top_segments"), "book_id")
        .join(list_top_segments(total.asc(), "bottom_segments"), "book_id")
    )
