"""Queries for the lender's own cash flow and its forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.features.loans import with_segment
from creditloom.forecasting import (
    accuracy,
    reports,
    scenarios,
    seasonal,
    smoothing,
    variance,
)
from creditloom.forecasting.series import (
    SEGMENT,
    fill_gaps,
    loans_with_velocity,
    monthly_cashflow,
    pack,
)
from creditloom.mart.dimensions import segment_dimension
from creditloom.portfolio import Portfolio
from creditloom.sources.scratch import materialize

STATE_AND_GRADE = ("addr_state", "grade")


def segment_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly repayments, disbursements and transaction velocity per segment.

    A segment is a combination of grade bucket and region.
    """
    portfolio = Portfolio(spark, data_dir)
    loans = with_segment(portfolio.with_region(_get_loans_with_velocity(portfolio)))
    cashflow = monthly_cashflow(loans, [*SEGMENT, "grade_bucket", "region"])
    return cashflow.select(
        *SEGMENT, "month_key", *cashflow.drop(*SEGMENT, "month_key").columns
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's cash-flow series with missing months filled."""
    return fill_gaps(segment_cashflow(spark, data_dir), SEGMENT)


def order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AIC of seven seasonal models per segment and flag the selected model."""
    return seasonal.fit_candidates(
        _load_packed_series(spark, data_dir), SEGMENT
    ).select(
        *SEGMENT, "candidate_no", "arima_order", "seasonal_order", "aic", "is_chosen"
    )


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-month-ahead backtests of each segment's model, refitting every month."""
    return seasonal.walk_forward(_select_backtest_fits(spark, data_dir), SEGMENT)


def smoothing_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-month-ahead backtests of Holt-Winters smoothing on each segment."""
    return smoothing.smoothing_benchmark(_load_packed_series(spark, data_dir), SEGMENT)


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backtest errors of the seasonal and smoothing models per segment."""
    best_fits = materialize(_select_backtest_fits(spark, data_dir))
    return accuracy.compare_models(
        best_fits, accuracy.run_backtests(best_fits, SEGMENT), SEGMENT
    )


def state_grade_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of net cash flow per state and grade, with prediction intervals."""
    loans = _get_loans_with_velocity(Portfolio(spark, data_dir)).filter(
        col("addr_state").isNotNull()
    )
    series = fill_gaps(monthly_cashflow(loans, STATE_AND_GRADE), STATE_AND_GRADE)
    best_fits = seasonal.chosen_fits(pack(series, STATE_AND_GRADE), STATE_AND_GRADE)
    return seasonal.forecast_horizon(best_fits, STATE_AND_GRADE).drop("effects")


def velocity_shock(
    spark: SparkSession,
    data_dir: str,
    shocks_pct: Sequence[float] = scenarios.VELOCITY_SHOCKS_PCT,
) -> DataFrame:
    """Estimate the impact of lower transaction velocity on each segment's six-month forecast."""
    horizon = seasonal.forecast_horizon(_select_best_fits(spark, data_dir), SEGMENT)
    return scenarios.velocity_shock(horizon, shocks_pct)


def disbursement_surge(
    spark: SparkSession,
    data_dir: str,
    surges_pct: Sequence[float] = scenarios.DISBURSEMENT_SURGES_PCT,
) -> DataFrame:
    """Estimate the impact of higher disbursements on each segment's six-month forecast."""
    horizon = seasonal.forecast_horizon(_select_best_fits(spark, data_dir), SEGMENT)
    return scenarios.disbursement_surge(horizon, surges_pct)


def own_cashflow_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lender's own forecasts to actual cash flow, with errors and explanations."""
    fact = reports.forecast_fact(_build_own_book(spark, data_dir))
    return variance.cashflow_view(fact, segment_dimension(spark)).drop("book_id")


def own_portfolio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the lender's own segments by six-month forecast and include backtest errors."""
    return reports.portfolio_forecast(_build_own_book(spark, data_dir)).drop("book_id")


def _build_own_book(spark: SparkSession, data_dir: str) -> DataFrame:
    best_fits = materialize(_select_backtest_fits(spark, data_dir))
    monthly_forecasts = accuracy.build_monthly_forecasts(
        best_fits, accuracy.run_backtests(best_fits, SEGMENT), SEGMENT
    )
    return materialize(reports.to_internal_book(monthly_forecasts))


def _get_loans_with_velocity(portfolio: Portfolio) -> DataFrame:
    return loans_with_velocity(portfolio.loans, portfolio.links, portfolio.ledger)


def _load_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack(monthly_series(spark, data_dir), SEGMENT)


def _select_best_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal.chosen_fits(_load_packed_series(spark, data_dir), SEGMENT)


def _select_backtest_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal.chosen_fits(
        seasonal.backtestable(_load_packed_series(spark, data_dir), SEGMENT), SEGMENT
    )
