"""Backtest accuracy metrics for forecast series: capped MAPE, MAE and bias."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, percentile, when

from creditloom.forecasting.seasonal import (
    fitted_history,
    forecast_horizon,
    walk_forward,
)
from creditloom.forecasting.smoothing import smoothing_benchmark
from creditloom.functions.numbers import guarded_ratio, as_double
from creditloom.sources.schemas import Schema

MIN_VALIDATION_STEPS = 5

# Cap percentage errors at this quantile so that one near-zero month cannot dominate the MAPE.
ERROR_CAP = 0.95

ACCURACY_METRICS_SCHEMA: Schema = {
    "n_validation_steps": "int",
    "model_mape": "double",
    "model_mae": "double",
    "model_bias": "double",
    "benchmark_mape": "double",
    "benchmark_mae": "double",
    "lift_pp": "double",
}


def percent_error(forecast_col: str) -> Column:
    """Return ``100 * (actual - forecast) / abs(actual)``; very large if the actual is zero."""
    actual = col("actual_cash_flow")
    return guarded_ratio(100 * as_double(actual - col(forecast_col)), F.abs(actual))


def with_accuracy_metrics(
    monthly_df: DataFrame, keys: Sequence[str], is_step: Column, **extra_forecasts: str
) -> DataFrame:
    """Add per-series accuracy metrics to each row, computed over the months matching ``is_step``.

    Adds ``<name>_mape``, ``<name>_mae`` and ``<name>_bias`` for the model's ``backtest_forecast``,
    the ``benchmark_forecast`` and each extra forecast. Metrics are null with fewer than five
    validation steps.
    """
    window = Window.partitionBy(*keys)
    forecasts = {
        "model": "backtest_forecast",
        "benchmark": "benchmark_forecast",
        **extra_forecasts,
    }
    errors, metrics = {}, {}
    for name, forecast_col in forecasts.items():
        error_col = f"_{name}_miss"
        ape_col = f"_{name}_size"
        uncapped_ape = when(is_step, F.abs(percent_error(forecast_col)))
        cap = percentile(uncapped_ape, ERROR_CAP).over(window)
        errors[error_col] = when(
            is_step, as_double(col(forecast_col) - col("actual_cash_flow"))
        )
        errors[ape_col] = when(uncapped_ape.isNotNull(), least(uncapped_ape, cap))
        n_steps = count(error_col).over(window)
        metrics[f"_{name}_steps"] = n_steps.cast("int")
        for metric, error in (
            ("mape", ape_col),
            ("mae", F.abs(error_col)),
            ("bias", error_col),
        ):
            metrics[f"{name}_{metric}"] = when(
                n_steps >= MIN_VALIDATION_STEPS, avg(error).over(window)
            )
    return (
        monthly_df.withColumns(errors)
        .withColumns(metrics)
        .withColumnRenamed("_model_steps", "n_validation_steps")
        .withColumn("lift_pp", col("benchmark_mape") - col("model_mape"))
        .drop(*errors, *(f"_{name}_steps" for name in forecasts))
    )


def run_backtests(selected_models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the seasonal model and benchmark forecasts for each series and backtest month."""
    seasonal = walk_forward(selected_models, keys).select(
        *keys,
        "month_key",
        col("forecast_actual_regressors").alias("backtest_forecast"),
        col("forecast_held_regressors").alias("held_forecast"),
    )
    # A left join is enough because the benchmark starts no later than the seasonal model.
    return smoothing_benchmark(selected_models, keys).join(
        seasonal, [*keys, "month_key"], "left"
    )


def build_monthly_forecasts(
    selected_models: DataFrame, backtests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union each series' fitted and backtested history with its forecast months."""
    history = fitted_history(selected_models, keys).join(
        backtests.drop("actual_cash_flow"), [*keys, "month_key"], "left"
    )
    horizon = forecast_horizon(selected_models, keys)
    return history.withColumn("is_forecast", lit(False)).unionByName(
        horizon.withColumn("is_forecast", lit(True)), allowMissingColumns=True
    )


def compare_models(
    selected_models: DataFrame, backtests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each series' selected ARIMA orders and the backtest metrics of both models."""
    monthly_metrics = with_accuracy_metrics(
        backtests, keys, lit(True), held="held_forecast"
    )
    series_metrics = monthly_metrics.select(
        *keys, *ACCURACY_METRICS_SCHEMA, "held_mape"
    ).dropDuplicates(list(keys))
    return selected_models.select(
        *keys,
        "history_months",
        col("arima_order").alias("best_order"),
        col("seasonal_order").alias("best_seasonal_order"),
    ).join(series_metrics, list(keys))
