"""Exact percentiles at any scale, without sorting or collecting whole columns.

Spark's ``percentile`` sends every distinct value to one task. Here a mergeable sketch brackets
each target rank, and the next pass searches only that bracket, which holds a few thousandths
of the values. Once few enough remain, they are sorted. Ten million values take two passes and a
trillion take four; no pass shuffles rows.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from creditloom.functions.numbers import ColumnOrName, as_double

QUANTILE_GRID_STEPS = 1000
MAX_SORTED_VALUES = 100_000

# This accuracy bounds the sketch's relative rank error at 1/4000.
SKETCH_ACCURACY = 4000


def sketch_quantiles(column: ColumnOrName, probabilities: Iterable[float]) -> Column:
    """Aggregate a column into an array of approximate quantiles, each an observed value."""
    probability_array = expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return approx_percentile(column, probability_array, SKETCH_ACCURACY)


def estimate_percentiles(
    df: DataFrame, percentiles_by_col: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Estimate percentiles in one pass, as ``measure, percentile_no, value_count, estimate``."""
    estimates = [
        struct(
            lit(name).alias("measure"),
            lit(percentile).alias("percentile_no"),
            F.count(name).alias("value_count"),
            sketch_quantiles(as_double(name), (p / 100 for p in percentiles))[
                index
            ].alias("estimate"),
        )
        for name, percentiles in percentiles_by_col.items()
        for index, percentile in enumerate(percentiles)
    ]
    return df.agg(array(*estimates).alias("estimates")).select(inline("estimates"))


@dataclass(frozen=True)
class Percentiles:
    """A column's non-null count and its percentiles (each None if the count is zero)."""

    count: int
    values: tuple[float | None, ...]


@dataclass(frozen=True)
class _Bracket:
    """An interval containing a target value, with at most ``capacity`` values strictly inside."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    capacity: float = math.inf


def exact_percentiles(
    df: DataFrame,
    percentiles_by_col: Mapping[str, Sequence[int]],
    max_sorted: int = MAX_SORTED_VALUES,
) -> dict[str, Percentiles]:
    """Compute the requested percentiles of each column exactly. Values must be finite.

    Percentile ``p`` is at zero-based position ``p/100 * (n - 1)`` in the sorted non-null values,
    with linear interpolation. The input is scanned once per pass, so it should be narrow and
    either stored or materialized.
    """
    values_df = df.select(*(as_double(name).alias(name) for name in percentiles_by_col))
    summaries = _summarize_brackets(
        values_df, {_Bracket(name) for name in percentiles_by_col}, max_sorted
    )
    counts = {name: summaries[_Bracket(name)].inside for name in percentiles_by_col}

    pending = {
        (name, rank): _Bracket(name)
        for name, percentiles in percentiles_by_col.items()
        for percentile in percentiles
        for rank in _interpolation_ranks(percentile, counts[name])[:2]
        if counts[name]
    }
    resolved: dict[tuple[str, int], float] = {}
    while pending:
        results = {
            key: _narrow_bracket(bracket, summaries[bracket], key[1], max_sorted)
            for key, bracket in pending.items()
        }
        pending = {
            key: result
            for key, result in results.items()
            if isinstance(result, _Bracket)
        }
        resolved |= {
            key: result for key, result in results.items() if key not in pending
        }
        summaries = _summarize_brackets(values_df, set(pending.values()), max_sorted)

    def interpolate(name: str, percentile: int) -> float | None:
        if not counts[name]:
            return None
        lower, upper, weight = _interpolation_ranks(percentile, counts[name])
        return (
            resolved[name, lower]
            + (resolved[name, upper] - resolved[name, lower]) * weight
        )

    return {
        name: Percentiles(
            counts[name], tuple(interpolate(name, p) for p in percentiles)
        )
        for name, percentiles in percentiles_by_col.items()
    }


def _interpolation_ranks(percentile: int, count: int) -> tuple[int, int, float]:
    """Return the one-based ranks on either side of a percentile and the upper rank's weight."""
    index, remainder = divmod(percentile * (count - 1), 100)
    return index + 1, index + 1 + bool(remainder), remainder / 100


def _summarize_brackets(
    df: DataFrame, brackets: set[_Bracket], max_sorted: int
) -> dict[_Bracket, Row]:
    """Count the values up to and inside each bracket and compute its quantile grid in one pass.

    ``ladder`` holds the sorted values if they fit in ``max_sorted``, else evenly spaced quantiles.
    """
    if not brackets:
        return {}

    def summarize(bracket: _Bracket) -> Column:
        value = col(bracket.column)
        value_in_bracket = when((value > bracket.low) & (value < bracket.high), value)
        if bracket.capacity <= max_sorted:
            grid = sort_array(collect_list(value_in_bracket))
        else:
            grid = sketch_quantiles(
                value_in_bracket,
                (i / QUANTILE_GRID_STEPS for i in range(QUANTILE_GRID_STEPS + 1)),
            )
        return struct(
            count_if(value <= bracket.low).alias("before"),
            F.count(value_in_bracket).alias("inside"),
            grid.alias("ladder"),
        )

    sorted_brackets = sorted(
        brackets, key=lambda bracket: (bracket.column, bracket.low, bracket.high)
    )
    summaries = (
        summarize(bracket).alias(f"fence_{i}")
        for i, bracket in enumerate(sorted_brackets)
    )
    return dict(zip(sorted_brackets, df.agg(*summaries).first()))


def _narrow_bracket(
    bracket: _Bracket, summary: Row, rank: int, max_sorted: int
) -> float | _Bracket:
    """Return the value at ``rank`` if the summary determines it, otherwise a narrower bracket."""
    rank -= summary.before
    if rank <= 0:
        return bracket.low
    if rank > summary.inside:
        return bracket.high
    if bracket.capacity <= max_sorted:
        return summary.ladder[rank - 1]
    # Pad each side by one grid step, which is four times the sketch's rank error.
    step = rank * QUANTILE_GRID_STEPS // summary.inside
    low = summary.ladder[max(step - 1, 0)]
    high = summary.ladder[min(step + 2, QUANTILE_GRID_STEPS)]
    capacity = summary.inside * (3 / QUANTILE_GRID_STEPS + 2 / SKETCH_ACCURACY) + 1
    return _Bracket(bracket.column, low, high, capacity)
