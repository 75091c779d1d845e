"""Spark's built-in sketches, sized for stated error bounds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    inline,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

_HLL_INDEX_BITS = 14
_MERGE_GROUPS = 256
_TASKS_PER_MERGE = 64


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch with a standard error below 1%."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_INDEX_BITS)


def frequent_items(
    df: DataFrame, key: str, item: str, inverse_support: int
) -> DataFrame:
    """Return the items that make up at least ``1 / inverse_support`` of each key's rows, with ``est_count``.

    There are no false negatives. Counts are overestimated by at most half the threshold, so no item
    below half the threshold is reported. Sketches are merged in two stages, so that no single task
    has to merge those of the whole cluster.
    """
    # A sketch with m slots overcounts by at most 3.5 / m, and tracks items in 3/4 of its slots.
    max_tracked = lit(6 * inverse_support)
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE) % _MERGE_GROUPS
    sketches = (
        df.withColumn("_merge_group", merge_group)
        .groupBy(key, "_merge_group")
        .agg(
            count("*").alias("total"),
            call_function("approx_top_k_accumulate", item, max_tracked).alias("sketch"),
        )
        .groupBy(key)
        .agg(
            F.sum("total").alias("total"),
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
    )
    estimates = call_function(
        "approx_top_k_estimate", "sketch", lit(2 * inverse_support)
    )
    top_items = sketches.select(key, "total", inline(estimates))
    frequent = top_items.filter(col("count") * inverse_support >= col("total"))
    return frequent.select(
        key, col("item").alias(item), col("count").alias("est_count")
    )
