"""Point-in-time behaviour features, computed as of given timestamps to prevent data leakage.

A transaction is available once it has been received and its month has ended. Transactions and as-of
timestamps are unioned into one timeline per customer month, and running totals give the month's
state at each timestamp. Cost scales with the sum of their row counts rather than the product.
Timelines are partitioned by day to spread skewed accounts across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    desc,
    expr,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from creditloom.features.ledger import (
    CUSTOMER_MONTH_KEYS,
    clean_ledger,
    flow_conditions,
    ledger_sort_key,
    summarise_totals,
)
from creditloom.features.master import LEDGER_FEATURES
from creditloom.features.trends import with_trends
from creditloom.functions.numbers import MONEY, zero_if_null, as_double
from creditloom.operators.joins import find_hot_keys, salted_join
from creditloom.operators.ranking import first_per_key
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize

_AS_OF_KEYS = ("customer_id", "moment")
_DAILY_KEYS = (*CUSTOMER_MONTH_KEYS, "day")
_VARIANCE_COLUMNS = {"amount": "amount", "balance": "balance_after"}


def features_as_of(
    loans: DataFrame, as_of_col: str, links: DataFrame, raw_ledger: DataFrame
) -> DataFrame:
    """Add the borrower's features for each ``loan_id`` as of the date or time in ``as_of_col``.

    ``raw_ledger`` must include ``received_at``. Adds ``customer_id``, the latest available
    ``feature_month``, the ``known_months`` count and the latest month's ledger features. Features
    default to 0 if no transaction is available.
    """
    as_of_ts = col(as_of_col).cast("timestamp_ntz")
    linked_loans, arrivals = run_concurrently(
        raw_ledger.sparkSession,
        lambda: materialize(loans.join(links, "loan_id", "left")),
        lambda: materialize(
            _aggregate_arrivals(clean_ledger(raw_ledger, "received_at"))
        ),
    )
    as_of_points = (
        linked_loans.select("customer_id", as_of_ts.alias("moment")).dropna().distinct()
    )
    summaries = summarise_totals(
        _compute_totals_as_of(arrivals, as_of_points), "moment"
    )
    months = with_trends(summaries, _AS_OF_KEYS)
    counted = months.withColumn(
        "known_months", F.count("*").over(Window.partitionBy(*_AS_OF_KEYS))
    )
    latest = first_per_key(counted, _AS_OF_KEYS, [desc("month_key")]).select(
        "customer_id",
        col("moment").alias("_moment"),
        col("month_key").alias("feature_month"),
        "known_months",
        *LEDGER_FEATURES,
    )
    return (
        linked_loans.withColumn("_moment", as_of_ts)
        .join(latest, ["customer_id", "_moment"], "left")
        .select(
            *loans.columns,
            "customer_id",
            "feature_month",
            zero_if_null("known_months").cast("int").alias("known_months"),
            *(as_double(zero_if_null(name)).alias(name) for name in LEDGER_FEATURES),
        )
    )


def _additive_terms() -> dict[str, Column]:
    """Return per-transaction terms to sum by month. Squaring cents keeps variances exact."""
    terms = {
        name: when(cond, col("amount")) for name, cond in flow_conditions().items()
    }
    for prefix, column in _VARIANCE_COLUMNS.items():
        cents = (col(column) * 100).cast("decimal(18,0)")
        terms[f"{prefix}_count"] = cents.isNotNull().cast("int")
        terms[f"{prefix}_cents"] = cents
        terms[f"{prefix}_squares"] = cents * cents
    return terms


def _total_aggregates(
    terms: dict[str, Column], window: WindowSpec | None = None
) -> list[Column]:
    """Build group or window aggregates for the sum of each term and the latest balance."""
    totals = {name: F.sum(term) for name, term in terms.items()} | {
        "latest": F.max("latest")
    }
    return [
        (total.over(window) if window else total).alias(name)
        for name, total in totals.items()
    ]


def _aggregate_arrivals(ledger: DataFrame) -> DataFrame:
    """Aggregate transactions by customer month and the time they become available (``moment``)."""
    month_end = add_months("month_key", 1).cast("timestamp_ntz")
    balance = struct(ledger_sort_key().alias("order"), "balance_after")
    return (
        ledger.withColumn("latest", when(col("balance_after").isNotNull(), balance))
        .groupBy(
            *CUSTOMER_MONTH_KEYS, greatest("received_at", month_end).alias("moment")
        )
        .agg(*_total_aggregates(_additive_terms()))
    )


def _compute_totals_as_of(arrivals: DataFrame, as_of_points: DataFrame) -> DataFrame:
    """Compute monthly totals of the transactions available at each customer's as-of timestamps."""
    terms = {name: col(name) for name in _additive_terms()}
    months = arrivals.groupBy(*CUSTOMER_MONTH_KEYS).agg(
        F.min("moment").alias("first_known")
    )
    hot_keys = find_hot_keys(as_of_points, "customer_id", partners=months)
    query_rows = (
        salted_join(
            as_of_points,
            months,
            "customer_id",
            "inner",
            hot=hot_keys,
            spread_by="moment",
        )
        .filter("first_known <= moment")
        .select(*CUSTOMER_MONTH_KEYS, "moment", lit(True).alias("is_question"))
    )
    events = arrivals.unionByName(query_rows, allowMissingColumns=True)
    timeline = materialize(events.withColumn("day", to_date("moment")))

    intraday_window = Window.partitionBy(*_DAILY_KEYS).orderBy("moment")
    intraday_totals = timeline.select(
        *_DAILY_KEYS,
        "moment",
        "is_question",
        *_total_aggregates(terms, intraday_window),
    )
    month_window = Window.partitionBy(*CUSTOMER_MONTH_KEYS).orderBy("day")
    prior_days_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = (
        timeline.groupBy(*_DAILY_KEYS)
        .agg(*_total_aggregates(terms))
        .select(
            *_DAILY_KEYS,
            struct(*_total_aggregates(terms, prior_days_window)).alias("before"),
        )
    )
    as_of_totals = (
        intraday_totals.filter("is_question")
        .join(prior_totals, list(_DAILY_KEYS))
        .withColumns(
            {
                name: zero_if_null(name) + zero_if_null(f"before.{name}")
                for name in terms
            }
        )
    )
    return as_of_totals.select(
        *CUSTOMER_MONTH_KEYS,
        "moment",
        greatest("latest", "before.latest")["balance_after"].alias("last_balance"),
        *(col(name).cast(MONEY) for name in flow_conditions()),
        *(f"{prefix}_count" for prefix in _VARIANCE_COLUMNS),
        *(
            expr(f"cast({p}_cents as decimal(28,0)) * 0.01").alias(f"{p}_sum")
            for p in _VARIANCE_COLUMNS
        ),
        *(
            _variance(prefix).alias(f"{prefix}_variance")
            for prefix in _VARIANCE_COLUMNS
        ),
    )


def _variance(prefix: str) -> Column:
    """Compute the sample variance from the count, sum and sum of squares.

    Centring on the mean in whole cents, using integer arithmetic, avoids catastrophic cancellation.
    """
    count, cents, squares = (
        col(f"{prefix}_{stat}") for stat in ("count", "cents", "squares")
    )
    int_mean = expr(f"{prefix}_cents div {prefix}_count")
    remainder = cents % count
    squared_deviations = (
        as_double(squares - int_mean * (cents + remainder))
        - as_double(remainder) ** 2 / count
    )
    return when(count > 1, squared_deviations / (count - 1) / 100**2)
