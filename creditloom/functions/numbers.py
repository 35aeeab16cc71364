"""Arithmetic on money and ratios.

Money is summed as decimals, so totals are exact regardless of row order. Ratios are doubles.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, expr, lit, try_divide, when

ColumnOrName = Column | str

MONEY = "decimal(18,2)"

# Added to denominators that may be zero.
EPSILON = 1e-9


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null.

    Unlike ``dropna``, this builds one predicate per column. The optimizer pushes each down
    separately and avoids inferring a wide constraint for every combination of column aliases.
    """
    return expr(" and ".join(f"`{name}` is not null" for name in columns))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0)


def guarded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide by ``denominator + EPSILON``, so a zero denominator gives a very large ratio."""
    return try_divide(as_double(numerator), as_double(denominator) + EPSILON)


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is zero."""
    return try_divide(as_double(as_column(part) * 100), as_double(total))


def sigmoid(log_odds: ColumnOrName) -> Column:
    return 1.0 / (1.0 + exp(-as_column(log_odds)))


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching ``where``, or 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return zero_if_null(F.sum(filtered_amount)).cast(MONEY)


def money_mean(amount: ColumnOrName) -> Column:
    """Return the mean amount as a double. ``avg`` would round it to six decimal places."""
    return try_divide(as_double(F.sum(amount)), count(amount))
