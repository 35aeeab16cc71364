"""Ledger cleaning and aggregation by customer and month."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_format,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    make_dt_interval,
    max_by,
    sqrt,
    timestamp_diff,
    trunc,
    try_divide,
    var_samp,
    when,
)

from creditloom.functions.numbers import (
    MONEY,
    clip,
    flag,
    guarded_ratio,
    zero_if_null,
    as_double,
)
from creditloom.operators.joins import find_hot_keys
from creditloom.sources.schemas import SOURCE_SCHEMAS, Schema
from creditloom.sources.scratch import materialize

# Transaction types that debit or credit an account.
OUTFLOW_TYPES = ("CASH_OUT", "TRANSFER", "DEBIT", "PAYMENT")
INFLOW_TYPE = "CASH_IN"

# Each ledger step is one hour; step 1 begins at this timestamp.
LEDGER_START_TIMESTAMP = "2019-01-01 00:00:00"

RATIO_LIMIT = 100.0

CUSTOMER_MONTH_KEYS = ("customer_id", "month_key")

CLEAN_LEDGER_SCHEMA: Schema = {
    "txn_id": "bigint",
    "customer_id": "string",
    "transaction_date": "timestamp_ntz",
    "month_key": "date",
    "transaction_type": "string",
    "amount": MONEY,
    "balance_before": MONEY,
    "balance_after": MONEY,
    "fraud_flag": "int",
}

MONTHLY_TOTALS_SCHEMA: Schema = {
    "customer_id": "string",
    "month_key": "date",
    "amount_count": "bigint",
    "amount_sum": MONEY,
    "amount_variance": "double",
    "total_outflow": MONEY,
    "total_inflow": MONEY,
    "cashout_amount": MONEY,
    "balance_count": "bigint",
    "balance_sum": "decimal(28,2)",
    "balance_variance": "double",
    "last_balance": MONEY,
    "last_order": "decimal(38,0)",
}

MONTHLY_SUMMARY_SCHEMA: Schema = {
    "customer_id": "string",
    "month_key": "date",
    "txn_count": "bigint",
    "total_amount": MONEY,
    "mean_amount": "double",
    "std_amount": "double",
    "total_outflow": MONEY,
    "total_inflow": MONEY,
    "cashout_amount": MONEY,
    "closing_balance": MONEY,
    "mean_balance": "double",
    "std_balance": "double",
    "cv_amount": "double",
    "withdrawal_deposit_ratio": "double",
    "cashout_proportion": "double",
    "max_withdrawal_to_balance": "double",
    "overdraft_flag": "int",
    "distress_flag": "int",
}


def is_not_fraud() -> Column:
    """Exclude fraud rows, which are cancelled and whose zeroed balances would distort features."""
    return col("is_fraud") == 0


def split_by_activity(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split entries into regular accounts, repartitioned by account, and hot-key accounts.

    Regular accounts are shuffled once: cleaning, totals and trends all reuse that partitioning.
    To avoid skew, hot-key accounts stay distributed across tasks until aggregated by month.
    """
    hot_keys = broadcast(materialize(find_hot_keys(entries, "name_orig")))
    regular_df = entries.join(hot_keys, "name_orig", "anti").repartition("name_orig")
    return regular_df, entries.join(hot_keys, "name_orig", "semi")


def clean_ledger(entries: DataFrame, *keep: str) -> DataFrame:
    """Return deduplicated, non-fraud customer transactions with a timestamp and month key."""
    return parse_ledger(
        entries.select(*SOURCE_SCHEMAS["ledger_entries"], *keep).distinct(), *keep
    )


def parse_ledger(entries: DataFrame, *keep: str) -> DataFrame:
    """Filter and parse raw entries into the clean ledger schema, without deduplicating."""
    offset = make_dt_interval(hours="step") - expr("interval 1 hour")
    txn_time = lit(LEDGER_START_TIMESTAMP).cast("timestamp_ntz") + offset
    is_valid = (
        is_not_fraud() & col("step").isNotNull() & col("name_orig").startswith("C")
    )
    return entries.filter(is_valid).select(
        "txn_id",
        col("name_orig").alias("customer_id"),
        txn_time.alias("transaction_date"),
        trunc(txn_time.cast("date"), "month").alias("month_key"),
        col("txn_type").alias("transaction_type"),
        "amount",
        col("old_balance_orig").alias("balance_before"),
        col("new_balance_orig").alias("balance_after"),
        col("is_fraud").alias("fraud_flag"),
        *keep,
    )


def flow_conditions() -> dict[str, Column]:
    """Return the transaction filter for each monthly cash flow column."""
    txn_type = col("transaction_type")
    return {
        "total_outflow": txn_type.isin(*OUTFLOW_TYPES),
        "total_inflow": txn_type == INFLOW_TYPE,
        "cashout_amount": txn_type == "CASH_OUT",
    }


def build_monthly_summary(ledger: DataFrame) -> DataFrame:
    """Compute cash flows, balances, volatility, ratios and stress flags per customer-month."""
    return summarise_totals(aggregate_monthly_totals(ledger))


def aggregate_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Compute mergeable counts, sums and variances per customer-month.

    Every aggregate has a fixed-width buffer, so Spark uses hash rather than sort aggregation, and
    each task reduces even a hot-key account to one row per month before the shuffle.
    """
    prepared = ledger.withColumns(
        {
            "cents": (col("amount") * 100).cast("bigint"),
            "order": when(col("balance_after").isNotNull(), ledger_sort_key()),
        }
    )

    def sum_amount_if(condition: Column) -> Column:
        cents = zero_if_null(F.sum(when(condition, col("cents"))))
        return (cents * lit(Decimal("0.01"))).cast(MONEY)

    return prepared.groupBy(*CUSTOMER_MONTH_KEYS).agg(
        F.count("amount").alias("amount_count"),
        sum_amount_if(lit(True)).alias("amount_sum"),
        var_samp("amount").alias("amount_variance"),
        *(
            sum_amount_if(condition).alias(name)
            for name, condition in flow_conditions().items()
        ),
        F.count("balance_after").alias("balance_count"),
        F.sum("balance_after").alias("balance_sum"),
        var_samp("balance_after").alias("balance_variance"),
        max_by("balance_after", "order").alias("last_balance"),
        F.max("order").alias("last_order"),
    )


def ledger_sort_key() -> Column:
    """Encode (timestamp, txn_id) as one numeric sort key, since a struct is not fixed-width."""
    start = lit(LEDGER_START_TIMESTAMP).cast("timestamp_ntz")
    seconds = timestamp_diff("SECOND", start, "transaction_date").cast("decimal(14,0)")
    return seconds * lit(Decimal(2**64)) + col("txn_id")


def merge_totals(new_df: DataFrame, stored_df: DataFrame, *keep: Column) -> DataFrame:
    """Merge new and stored totals, returning only the customer-months in ``new_df``."""

    def new_col(name: str) -> Column:
        return col(f"added.{name}")

    def old_col(name: str) -> Column:
        return col(f"stored.{name}")

    def sum_sides(name: str) -> Column:
        return zero_if_null(new_col(name)) + zero_if_null(old_col(name))

    def merge_variance(prefix: str) -> Column:
        count = f"{prefix}_count"
        total = f"{prefix}_sum"
        variance = f"{prefix}_variance"
        new_mean, old_mean = (
            try_divide(as_double(side(total)), side(count))
            for side in (new_col, old_col)
        )
        ss_within = sum(
            zero_if_null(side(variance) * (side(count) - 1))
            for side in (new_col, old_col)
        )
        ss_between = try_divide(
            (new_mean - old_mean) ** 2 * new_col(count) * old_col(count),
            sum_sides(count),
        )
        return when(
            sum_sides(count) > 1,
            (ss_within + zero_if_null(ss_between)) / (sum_sides(count) - 1),
        )

    last_order = greatest(new_col("last_order"), old_col("last_order"))
    last_balance = when(new_col("last_order") == last_order, new_col("last_balance"))
    non_additive = {
        **{name: col(name) for name in CUSTOMER_MONTH_KEYS},
        "amount_variance": merge_variance("amount"),
        "balance_variance": merge_variance("balance"),
        "last_balance": last_balance.otherwise(old_col("last_balance")),
        "last_order": last_order,
    }
    joined = new_df.alias("added").join(
        stored_df.alias("stored"), list(CUSTOMER_MONTH_KEYS), "left"
    )
    merged = {
        name: non_additive[name] if name in non_additive else sum_sides(name)
        for name in MONTHLY_TOTALS_SCHEMA
    }
    return joined.select(
        *(merged[c].cast(dtype).alias(c) for c, dtype in MONTHLY_TOTALS_SCHEMA.items()),
        *keep,
    )


def summarise_totals(totals: DataFrame, *keep: str) -> DataFrame:
    """Derive the monthly summary from monthly totals. Metrics with no data default to 0."""
    # Avoid division so that a balance of exactly 10% of the mean is not flagged due to rounding.
    is_overdrawn = col("last_balance") * (col("balance_count") * 10) < col(
        "balance_sum"
    )
    base_metrics = {
        "txn_count": col("amount_count"),
        "total_amount": col("amount_sum"),
        "mean_amount": zero_if_null(
            try_divide(as_double("amount_sum"), "amount_count")
        ),
        "std_amount": zero_if_null(sqrt("amount_variance")),
        "closing_balance": zero_if_null("last_balance"),
        "mean_balance": zero_if_null(
            try_divide(as_double("balance_sum"), "balance_count")
        ),
        "std_balance": zero_if_null(sqrt("balance_variance")),
        "overdraft_flag": flag(is_overdrawn),
        "distress_flag": flag(col("total_outflow") > col("total_inflow")),
    }
    ratios = {
        "cv_amount": guarded_ratio("std_amount", F.abs("mean_amount")),
        "withdrawal_deposit_ratio": guarded_ratio("total_outflow", "total_inflow"),
        "cashout_proportion": guarded_ratio("cashout_amount", F.abs("total_amount")),
        "max_withdrawal_to_balance": when(
            col("balance_count") > 0,
            guarded_ratio("total_outflow", F.abs("mean_balance")),
        ).otherwise(0.0),
    }
    return (
        totals.withColumns(base_metrics)
        .withColumns({name: clip(ratio, RATIO_LIMIT) for name, ratio in ratios.items()})
        .select(*MONTHLY_SUMMARY_SCHEMA, *keep)
    )


def active_customers(ledger: DataFrame, sketch_bits: int = 16) -> DataFrame:
    """Count transactions and estimate distinct customers per month, per quarter and for ``All``.

    The ledger is read once into one HyperLogLog sketch per month; the longer periods are unions
    of those sketches. With 16 bits the standard error is 0.4%.
    """
    monthly_sketches = ledger.groupBy("month_key").agg(
        F.count("*").alias("transactions"),
        hll_sketch_agg("customer_id", sketch_bits).alias("customers"),
    )
    labels = array(
        date_format("month_key", "yyyy-MM"),
        date_format("month_key", "yyyy-QQQ"),
        lit("All"),
    )
    zero_total = ledger.sparkSession.sql(
        "select 'All' as period_label, 0L as transactions"
    )
    return (
        monthly_sketches.select(
            explode(labels).alias("period_label"), "transactions", "customers"
        )
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("period_label")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("customers", True)).alias(
                "active_customers"
            ),
        )
        .withColumn("txn_per_customer", try_divide("transactions", "active_customers"))
    )
