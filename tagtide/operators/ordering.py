"""Sorts, ranks, row numbers and running aggregates that never put a whole table or group in one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from tagtide.functions.arrays import constant_array
from tagtide.functions.values import floor_div
from tagtide.session import get_shuffle_partitions
from tagtide.staging import materialize

Order = Sequence[Column | str]

_PARTITIONS_PER_LANE = 200


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in the ``place`` column.

    Each input partition is limited to ``k`` rows per group before the final shuffle. Spark does this
    automatically for a small ``k``. In a session sized for a large input, even ``k`` rows per
    partition are too many for one task, so an intermediate top-k runs over buckets of partitions.
    """

    def take_top_k(input_df: DataFrame, *group_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return input_df.withColumn("place", rank).filter(col("place") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_k(df.withColumn("_lane", spark_partition_id()), *keys, "_lane")
    n_buckets = get_shuffle_partitions(spark) // _PARTITIONS_PER_LANE
    if n_buckets > 1:
        df = take_top_k(
            df.withColumn("_lane", spark_partition_id() % n_buckets), *keys, "_lane"
        )
    return take_top_k(df.drop("_lane"), *keys)


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort rows, breaking ties by source partition ID so that equal sort keys can span several tasks."""
    return (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )


def number_rows(
    df: DataFrame,
    order: Order,
    name: str = "row_idx",
    start: int = 1,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Number all rows consecutively in the given order, keeping all columns or those in ``keep``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    cumulative partition sizes. Ties are broken by source partition ID, so a large group of
    duplicates spans several partitions.
    """
    keep = df.columns if keep is None else keep
    partitioned_df = materialize(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .sortWithinPartitions(*order)
        .select(
            *keep,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial")
        )
    )
    ranges = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (ranges[-1][0] + 1 if ranges else 0)
    for (index, min_id, _), first_row_number in zip(
        ranges, accumulate((size for *_, size in ranges), initial=start)
    ):
        offsets[index] = first_row_number - min_id
    row_number = col("_serial") + get(
        constant_array(offsets, "array<bigint>"), col("_range")
    )
    return partitioned_df.select(row_number.alias(name), *keep)


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    aggregate: Callable[[str], Column],
    value: str,
    keys: Sequence[str],
    position: Column,
    block_width: int,
) -> DataFrame:
    """Add the running ``min``, ``max`` or ``sum`` of ``value`` per key, excluding the current row.

    Rows must be unique by keys and (integer) position. A window over a whole key would put a hot
    key in one task, so positions are bucketed into blocks: one window over the block aggregates
    computes each block's starting value, and a second window runs within each block.
    """
    bucketed_df = df.withColumn("_position", position).withColumn(
        "_block", floor_div(col("_position"), block_width)
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame_bounds)
    )
    block_prefixes = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(aggregate(value).alias(value))
        .select(*keys, "_block", aggregate(value).over(block_window).alias(value))
    )
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(*frame_bounds)
    )
    return (
        bucketed_df.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(name, aggregate(value).over(row_window))
        .filter(col("_position").isNotNull())
        .drop("_position", "_block")
    )
