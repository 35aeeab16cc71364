"""Join helpers: size-checked broadcasts and salted joins for skewed keys."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from creditloom.sources.scratch import materialize

MAX_BROADCAST_ROWS = 200_000

# Session config key for the target number of rows per task for one join key, and its default.
SPLIT_OPTION = "creditloom.join.rowsPerSplit"
ROWS_PER_SPLIT = 50_000
MAX_HOT_KEYS = 100_000
NULL_KEY_SALT_BUCKETS = 2**20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within ``max_rows``."""
    df = materialize(df)
    return broadcast(df) if df.count() <= max_rows else df


def find_hot_keys(
    df: DataFrame,
    key: str,
    rows_per_split: int | None = None,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Return the most skewed join keys, each with its number of salt buckets in ``splits``.

    If the other side of the join has many rows per key, pass it as ``partners`` to weight each
    key by its join output row count.

    The result is capped so that it can be broadcast. A key excluded by the cap accounts for less
    than ``1 / MAX_HOT_KEYS`` of the rows and is joined without salting.
    """
    if rows_per_split is None:
        rows_per_split = int(
            df.sparkSession.conf.get(SPLIT_OPTION, str(ROWS_PER_SPLIT))
        )
    key_counts = df.groupBy(key).count().filter(col("count") > 1)
    join_size = col("count")
    if partners is not None:
        matches = partners.groupBy(key).agg(count("*").alias("matches"))
        key_counts = key_counts.join(matches, key, "left")
        join_size = join_size * coalesce("matches", lit(1))
    splits = least(ceil(join_size / rows_per_split), "count")
    return (
        key_counts.filter(join_size > rows_per_split)
        .orderBy(join_size.desc(), key)
        .limit(MAX_HOT_KEYS)
        .select(key, splits.alias("splits"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    *,
    hot: DataFrame,
    spread_by: str,
) -> DataFrame:
    """Return the same rows as ``left.join(right, key, how)``, salting skewed keys in ``left``.

    For keys in ``hot``, left rows are assigned to salt buckets by the hash of ``spread_by``, and
    right rows are replicated to every bucket. Left rows with a null join key never match,
    so they are salted without replicating the right side.
    """
    hot = broadcast(hot)
    splits = coalesce("splits", lit(1))
    salt_buckets = when(col(key).isNull(), NULL_KEY_SALT_BUCKETS).otherwise(splits)
    salted_left = left.join(hot, key, "left").select(
        *left.columns, pmod(xxhash64(spread_by), salt_buckets).alias("_salt")
    )
    replicated_right = right.join(hot, key, "left").select(
        *right.columns, explode(sequence(lit(0), splits - 1)).alias("_salt")
    )
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")
