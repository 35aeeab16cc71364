"""Plain-English commentary shown at the top of the executive dashboard."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit, struct, when

from creditloom.forecasting.reports import SERIES_KEYS, compute_series_metrics
from creditloom.functions.numbers import money_sum, zero_if_null, percent, as_double
from creditloom.functions.text import currency_text
from creditloom.operators.quantiles import exact_percentiles
from creditloom.risk.scorecard import CONCENTRATION_FLAGS
from creditloom.sources.scratch import materialize


def build_commentary(
    segments: DataFrame, forecasts: DataFrame, portfolio_label: str = "the book"
) -> DataFrame:
    """Build four commentary sections from the segment risk view and the saved forecasts.

    Each row has ``section_no``, ``section``, ``commentary`` and ``needs_attention``, which flags
    adverse results. ``portfolio_label`` names the portfolio that the forecasts cover.
    """
    sections = {
        "Portfolio risk": _build_risk_section(segments),
        "Concentration": _build_concentration_section(segments),
        "Cash-flow outlook": _build_outlook_section(forecasts, portfolio_label),
        "Forecast accuracy": _build_accuracy_section(forecasts),
    }
    numbered_sections = [
        section_df.select(
            lit(section_no).alias("section_no"), lit(title).alias("section"), "*"
        )
        for section_no, (title, section_df) in enumerate(sections.items(), 1)
    ]
    return reduce(DataFrame.unionByName, numbered_sections)


def _build_section(
    df: DataFrame, text: Column, needs_attention: Column, fallback_text: str
) -> DataFrame:
    has_rows = count("*") > 0
    return df.agg(
        when(has_rows, text).otherwise(fallback_text).alias("commentary"),
        (has_rows & needs_attention).alias("needs_attention"),
    )


def _build_risk_section(segments: DataFrame) -> DataFrame:
    n_loans = F.sum("total_loans")
    total_exposure = money_sum("total_exposure")
    par_value = money_sum("par_value")
    expected_rate = percent(
        F.sum(col("avg_default_probability") * col("total_loans")), n_loans
    )
    observed_rate = percent(F.sum("actual_defaults"), n_loans)
    text = format_string(
        "The scored book holds %,d loans worth %s. Of this, %s (%.1f%%) in %,d loans is at risk, "
        "and the watchlist has %,d. The mean default probability is %.1f%%, %s the observed "
        "default rate of %.1f%%.",
        n_loans,
        currency_text(total_exposure),
        currency_text(par_value),
        zero_if_null(percent(par_value, total_exposure)),
        F.sum("at_risk_loans"),
        F.sum("watchlist_loans"),
        expected_rate,
        when(expected_rate < observed_rate, "below").otherwise("which covers"),
        observed_rate,
    )
    return _build_section(
        segments, text, expected_rate < observed_rate, "No loan has been scored."
    )


def _build_concentration_section(segments: DataFrame) -> DataFrame:
    top_segment = F.max(
        struct("par_value", "segment_id", "income_band", "par_concentration_pct")
    )
    n_flagged = count_if(col("concentration_flag") != "Normal")
    n_critical = count_if(col("segment_risk_label") == "Critical")
    text = format_string(
        "The most value at risk, %s or %.1f%% of the book, lies in %s at income %s. Groups whose "
        "value at risk reaches %d%% of the book: %d of %d. Groups rated Critical: %d.",
        currency_text(top_segment["par_value"]),
        zero_if_null(top_segment["par_concentration_pct"]),
        top_segment["segment_id"],
        top_segment["income_band"],
        lit(min(CONCENTRATION_FLAGS)),
        n_flagged,
        count("*"),
        n_critical,
    )
    return _build_section(
        segments, text, n_flagged > 0, "There is no exposure to break down."
    )


def _build_outlook_section(forecasts: DataFrame, portfolio_label: str) -> DataFrame:
    segment_totals = (
        forecasts.filter("is_forecast")
        .groupBy(*SERIES_KEYS)
        .agg(money_sum("forecasted_cash_flow").alias("total"))
        .groupBy("segment_id")
        .agg(
            money_sum("total").alias("total"),
            count("*").alias("series"),
            count_if(col("total") > 0).alias("in_surplus"),
        )
    )
    net_cash_flow = money_sum("total")
    sort_key = struct("total", "segment_id")
    text = format_string(
        "The forecasts for %s add up to a net %s of %s over their horizon, with %,d of %,d series "
        "in surplus. The strongest segment is %s at %s and the weakest is %s at %s.",
        lit(portfolio_label),
        when(net_cash_flow > 0, "inflow").otherwise("outflow"),
        currency_text(F.abs(net_cash_flow)),
        F.sum("in_surplus"),
        F.sum("series"),
        F.max(sort_key)["segment_id"],
        currency_text(F.max(sort_key)["total"]),
        F.min(sort_key)["segment_id"],
        currency_text(F.min(sort_key)["total"]),
    )
    return _build_section(
        segment_totals, text, net_cash_flow < 0, "No forecast is stored."
    )


def _build_accuracy_section(forecasts: DataFrame) -> DataFrame:
    backtest_metrics = materialize(
        compute_series_metrics(forecasts).filter(col("lift_pp").isNotNull())
    )
    # Use medians because a single month without cash flow can greatly inflate a series' MAPE.
    medians = exact_percentiles(
        backtest_metrics, {"model_mape": [50], "benchmark_mape": [50]}
    )
    model_mape, benchmark_mape = (
        as_double(lit(median.values[0])) for median in medians.values()
    )
    text = format_string(
        "In backtests the typical series is off by %.1f%% a month, against %.1f%% for the "
        "benchmark. The model beats the benchmark in %,d of %,d validated series, and forecasts "
        "too much cash on average in %,d.",
        model_mape,
        benchmark_mape,
        count_if(col("lift_pp") > 0),
        count("*"),
        count_if(col("model_bias") > 0),
    )
    return _build_section(
        backtest_metrics,
        text,
        model_mape > benchmark_mape,
        "No forecast has been validated.",
    )
