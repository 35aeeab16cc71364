"""Population stability index (PSI) per group and period, using exact baseline deciles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    when,
    zip_with,
)

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.joins import broadcast_if_small
from creditloom.operators.quantiles import SKETCH_ACCURACY, sketch_quantiles
from creditloom.operators.ranking import with_running_totals

NUM_BINS = 10
MIN_BIN_PROPORTION = 0.0001


def population_stability_index(
    df: DataFrame, group_col: str, value_col: str, period_col: str
) -> DataFrame:
    """Return ``baseline_rows``, ``period_rows`` and ``psi`` for each group and period.

    Rows with a null period form the baseline; groups without one are omitted. Bin edge ``k`` is the
    smallest baseline value with at least ``k`` tenths of the baseline at or below it, and a value's
    bin is the number of edges strictly below it. This equals the number of whole tenths of the
    baseline strictly below the value, so one running count bins all values without computing the
    edges. The input is scanned twice.
    """
    is_baseline = col(period_col).isNull()
    counts = (
        _prebin_values(df, group_col, value_col, period_col)
        .groupBy(group_col, "zone", value_col, period_col)
        .agg(count("*").alias("size"))
        .withColumn("baseline", when(is_baseline, col("size")).otherwise(0))
    )
    order = ["zone", value_col, col(period_col).asc_nulls_last()]
    bin_index = expr(
        f"least({NUM_BINS - 1}, {NUM_BINS} * (running_baseline - baseline) div all_baseline)"
    )
    bin_counts = [
        zero_if_null(F.sum(when(col("bin") == k, col("size")))) for k in range(NUM_BINS)
    ]
    histograms = (
        with_running_totals(counts, ["baseline"], order, [group_col])
        .filter(col("all_baseline") > 0)
        .withColumn("bin", bin_index)
        .groupBy(group_col, period_col)
        .agg(
            F.sum("size").alias("period_rows"), array(*bin_counts).alias("period_bins")
        )
    )
    baselines = histograms.filter(is_baseline).select(
        group_col,
        col("period_rows").alias("baseline_rows"),
        col("period_bins").alias("baseline_bins"),
    )

    def compute_psi_term(period_count: Column, baseline_count: Column) -> Column:
        actual = greatest(period_count / col("period_rows"), lit(MIN_BIN_PROPORTION))
        expected = greatest(
            baseline_count / col("baseline_rows"), lit(MIN_BIN_PROPORTION)
        )
        return (actual - expected) * log(actual / expected)

    terms = zip_with("period_bins", "baseline_bins", compute_psi_term)
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        histograms.filter(~is_baseline)
        .join(baselines, group_col)
        .select(group_col, period_col, "baseline_rows", "period_rows", psi.alias("psi"))
    )


def _prebin_values(
    df: DataFrame, group_col: str, value_col: str, period_col: str
) -> DataFrame:
    """Assign each value a ``zone`` index and null out values that cannot be near a bin edge.

    A sketch brackets each edge with a margin of twice its error. Values between adjacent brackets
    share a bin, so they aggregate to one row before the shuffle; about 1% of rows keep their value.
    """
    margin = 2 / SKETCH_ACCURACY
    probabilities = [
        k / NUM_BINS + offset
        for k in range(1, NUM_BINS)
        for offset in (-margin, margin)
    ]
    baseline = df.filter(col(period_col).isNull())
    bounds = baseline.groupBy(group_col).agg(
        sketch_quantiles(value_col, probabilities).alias("fences")
    )
    is_in_bracket = col("zone").bitwiseAND(1) == 1
    return (
        df.join(broadcast_if_small(bounds), group_col)
        .withColumn("zone", expr(_binary_search_sql(value_col, 0, len(probabilities))))
        .select(
            group_col,
            period_col,
            "zone",
            when(is_in_bracket, col(value_col)).alias(value_col),
        )
    )


def _binary_search_sql(value_col: str, low: int, high: int) -> str:
    """Build a SQL binary search for the value's insertion index among the bracket bounds.

    Bounds come in inclusive lower/upper pairs, so an odd index means the value is inside a bracket.
    """
    if low == high:
        return str(low)
    mid = (low + high) // 2
    is_past_bound = f"`{value_col}` {'>' if mid % 2 else '>='} fences[{mid}]"
    upper_sql = _binary_search_sql(value_col, mid + 1, high)
    lower_sql = _binary_search_sql(value_col, low, mid)
    return f"if({is_past_bound}, {upper_sql}, {lower_sql})"
