"""Distributed cumulative sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tagtide.staging import materialize


def with_offset(
    df: DataFrame, size: str, order: Sequence[Column | str], group: str | None = None
) -> DataFrame:
    """Add ``offset``, the exclusive cumulative sum of ``size`` within each ``group``, or over the whole table.

    Rows are range-partitioned, so large groups and runs of identical rows are split across tasks.
    Only the first group of a partition can start in an earlier one, so the carry-over totals have
    at most one row per partition and are broadcast. Null is treated as a regular group key.
    """
    keyed = df.withColumns(
        {"_group": col(group) if group else lit(0), "_source": spark_partition_id()}
    )
    sorted_df = keyed.repartitionByRange(
        "_group", *order, "_source"
    ).sortWithinPartitions("_group", *order)
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = materialize(sorted_df.withColumns(position_cols))

    def sum_preceding(window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    join_key = struct("_group", "_range")
    totals = sorted_df.groupBy("_group", "_range").agg(F.sum(size).alias(size))
    partition_offset = sum_preceding(Window.partitionBy("_group").orderBy("_range"))
    carry = totals.select(join_key.alias("_part"), partition_offset.alias("_in"))
    joined = sorted_df.withColumn("_part", join_key).join(
        broadcast(carry.filter(col("_in") != 0)), "_part", "left"
    )
    offset = zeroifnull("_in") + sum_preceding(
        Window.partitionBy("_group", "_range").orderBy("_row")
    )
    return joined.select(*df.columns, offset.alias("offset"))
