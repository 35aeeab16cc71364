"""What-if forecasts.

The fitted model is linear in its regressors, so a scenario's impact is the change in the regressor
times its coefficient. Scenarios never require refitting the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from creditloom.forecasting.seasonal import REGRESSORS
from creditloom.forecasting.series import SEGMENT
from creditloom.functions.numbers import guarded_ratio, as_double

VELOCITY_SHOCKS_PCT = (10, 20, 30, 40, 50)
DISBURSEMENT_SURGES_PCT = (10, 30, 50, 100)


def velocity_shock(
    horizon: DataFrame,
    shocks_pct: Sequence[float] = VELOCITY_SHOCKS_PCT,
    keys: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Compute the forecast impact per series of each percentage drop in transaction velocity."""
    scenarios = horizon.withColumn(
        "shock_pct", _explode_shock_sizes(shocks_pct, "shock", limit=100)
    ).withColumn(
        "shocked_velocity", col("held_velocity") * (1 - col("shock_pct") / 100)
    )
    impact = (
        _regressor_effect("velocity") * col("held_velocity") * -col("shock_pct") / 100
    )
    comparison = _compare_to_baseline(
        scenarios, [*keys, "shock_pct"], "shocked_velocity", impact
    )
    return comparison.withColumnRenamed("scenario_cash_flow", "shocked_cash_flow")


def disbursement_surge(
    horizon: DataFrame,
    surges_pct: Sequence[float] = DISBURSEMENT_SURGES_PCT,
    keys: Sequence[str] = SEGMENT,
) -> DataFrame:
    """Compute the forecast impact per series of each percentage increase in disbursements."""
    disbursements = as_double("held_disbursements")
    scenarios = horizon.withColumn(
        "surge_pct", _explode_shock_sizes(surges_pct, "surge", limit=500)
    ).withColumn("surged_disbursements", disbursements * (1 + col("surge_pct") / 100))
    impact = _regressor_effect("lent") * disbursements * col("surge_pct") / 100
    comparison = _compare_to_baseline(
        scenarios, [*keys, "surge_pct"], "surged_disbursements", impact
    )
    return comparison.withColumnRenamed("scenario_cash_flow", "surged_cash_flow")


def _explode_shock_sizes(sizes: Sequence[float], kind: str, limit: int) -> Column:
    if not sizes or not all(0 < size < limit for size in sizes):
        raise ValueError(
            f"each {kind} must lie strictly between 0 and {limit} percent: {sizes}"
        )
    return explode(lit(sorted(set(sizes))))


def _regressor_effect(regressor: str) -> Column:
    return col("effects")[REGRESSORS.index(regressor)]


def _compare_to_baseline(
    scenarios: DataFrame, scenario_keys: Sequence[str], regressor: str, impact: Column
) -> DataFrame:
    window = Window.partitionBy(*scenario_keys)
    baseline = col("forecasted_cash_flow")
    total_impact = F.sum(impact).over(window)
    total_baseline = F.sum(baseline).over(window)
    return scenarios.select(
        *scenario_keys,
        "month_key",
        regressor,
        baseline.alias("baseline_cash_flow"),
        (baseline + impact).alias("scenario_cash_flow"),
        impact.alias("impact"),
        total_impact.alias("total_impact"),
        guarded_ratio(100 * total_impact, F.abs(total_baseline)).alias(
            "total_impact_pct"
        ),
    )
