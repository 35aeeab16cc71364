"""Ranks and running totals for groups that are too large for one task.

A plain window sends each group to one task. Here the rows are range-partitioned, each partition
is aggregated independently, and a table with one row per partition and group supplies the offset
from preceding partitions. Spark samples the range boundaries, so the partitioned rows are
materialized before they are read twice. The results do not depend on the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from creditloom.functions.numbers import ColumnOrName
from creditloom.operators.joins import broadcast_if_small
from creditloom.sources.scratch import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order``. Spark drops most other rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide table in which rows with the same key are identical.

    Each task keeps one row per key before the shuffle, and column pruning still applies.
    With string columns, ``dropDuplicates`` would also sort, and would add an aggregate per column.
    """
    return first_per_key(df, [key], [key])


def with_positions(
    df: DataFrame, order: Sequence[ColumnOrName], group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    ``order`` must have no ties within a group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*group, "_slice")
        .agg(count("*").alias("size"), F.min("_row").alias("first_row"))
        .select(
            *group,
            "_slice",
            (_sum_preceding_slices("size", group) - col("first_row")).alias("_shift"),
            _sum_all_slices("size", group).alias("group_size"),
        )
    )
    return partitioned_df.join(
        broadcast_if_small(offsets_df), [*group, "_slice"]
    ).select(*df.columns, (col("_row") + col("_shift")).alias("position"), "group_size")


def with_running_totals(
    df: DataFrame,
    count_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    group: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``running_<count>`` and the group total ``all_<count>``.

    ``order`` must have no ties within a group, and the count columns must be non-null.
    """
    running_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in count_cols}
        )
    )
    offsets_df = (
        partitioned_df.groupBy(*group, "_slice")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *group,
            "_slice",
            *(
                _sum_preceding_slices(name, group).alias(f"_earlier_{name}")
                for name in count_cols
            ),
            *(_sum_all_slices(name, group).alias(f"all_{name}") for name in count_cols),
        )
    )
    running_totals: Mapping[str, Column] = {
        f"running_{name}": col(f"running_{name}") + col(f"_earlier_{name}")
        for name in count_cols
    }
    return (
        partitioned_df.join(broadcast_if_small(offsets_df), [*group, "_slice"])
        .withColumns(running_totals)
        .drop("_slice", *(f"_earlier_{name}" for name in count_cols))
    )


def _sum_preceding_slices(count_col: str, group: Sequence[str]) -> Column:
    return F.sum(count_col).over(Window.partitionBy(*group).orderBy("_slice")) - col(
        count_col
    )


def _sum_all_slices(count_col: str, group: Sequence[str]) -> Column:
    return F.sum(count_col).over(Window.partitionBy(*group))
