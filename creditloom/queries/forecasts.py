"""Queries for the forecasts delivered by affiliated lenders."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.forecasting import reports, variance
from creditloom.mart.dimensions import segment_dimension
from creditloom.portfolio import Portfolio


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' backtest to its benchmark on capped MAPE, MAE and bias."""
    return reports.compute_series_metrics(Portfolio(spark, data_dir).forecasts)


def fact_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast fact table: one row per series and month, with series backtest errors."""
    return reports.forecast_fact(Portfolio(spark, data_dir).forecasts)


def cashflow_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts to actuals per series and month, with rolling error and an explanation."""
    return variance.cashflow_view(
        fact_forecasts(spark, data_dir), segment_dimension(spark)
    )


def cashflow_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly cash flow by book, grade bucket and segment."""
    forecasts = Portfolio(spark, data_dir).forecasts
    return variance.cashflow_drilldown(forecasts, segment_dimension(spark))


def segment_forecast_report(
    spark: SparkSession, data_dir: str, segment_id: str | None = None
) -> DataFrame:
    """Report each series' last six months, forecast and outlook, optionally for one segment."""
    portfolio = Portfolio(spark, data_dir)
    reports.require_forecasts(portfolio.table("affiliate_forecasts"))
    return reports.build_segment_report(
        reports.forecast_fact(portfolio.forecasts), segment_id
    )


def fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the in-sample goodness of fit of each series."""
    return reports.fit_quality(Portfolio(spark, data_dir).forecasts)


def worst_fit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five months with the largest fit errors for each series."""
    return reports.worst_fit_months(Portfolio(spark, data_dir).forecasts)


def portfolio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each book's segments by forecast cash flow."""
    return reports.portfolio_forecast(Portfolio(spark, data_dir).forecasts)


def portfolio_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's forecast total and its top and bottom three segments."""
    return reports.portfolio_totals(Portfolio(spark, data_dir).forecasts)
