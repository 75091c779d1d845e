"""Joins that stay balanced when the join keys are skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    unix_micros,
    when,
    xxhash64,
)

from tagtide.functions.values import MICROS_PER_SECOND
from tagtide.operators.ordering import with_preceding_aggregate
from tagtide.session import get_broadcast_threshold, get_shuffle_partitions
from tagtide.staging import SizedDataFrame, cached, materialize, materialize_with_size

HOT_KEY_SHARE = 0.002
_MAX_FILTER_VALUES = 1000
_KEYS_PER_CELL = 4
_MAX_BLOOM_CELLS = 2**22
_TIMELINE_BLOCK_MICROS = 60 * MICROS_PER_SECOND


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` table with few rows per key.

    Uses a broadcast join if the lookup table's measured size is within the broadcast threshold, and
    :func:`salted_join` otherwise. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if isinstance(lookup, DataFrame):
        lookup = materialize_with_size(lookup)
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.rows), list(keys), how)
    return salted_join(facts, lookup.rows, keys, how)


def semi_join_with_pushdown(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a stored table to ``keys_df`` on all columns of ``keys_df``.

    A small key set is also pushed down as an IN filter, which enables data skipping on sorted files.
    """
    keys = materialize_with_size(keys_df.distinct())
    if keys.n_rows <= _MAX_FILTER_VALUES and keys.fits_broadcast:
        for name, values in keys.rows.toArrow().to_pydict().items():
            table = table.filter(col(name).isin(set(values)))
    return lookup_join(table, keys, keys_df.columns, "left_semi")


def apply_bloom_filter(facts: DataFrame, lookup: SizedDataFrame, key: str) -> DataFrame:
    """Prefilter ``facts`` by the keys of a table too large to broadcast, without shuffling them.

    False positives are possible. Each key sets four bits in one 64-bit cell of a size-capped Bloom filter.
    """
    n_cells = min(lookup.n_rows // _KEYS_PER_CELL + 1, _MAX_BLOOM_CELLS)
    key_hash = xxhash64(key)
    cell = pmod(shiftright(key_hash, 24), lit(n_cells))
    # shiftleft uses only the lowest six bits of the shift amount.
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), F.hash(key_hash, lit(n)))
        for n in range(4)
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    cells = lookup.rows.groupBy(cell.alias("_cell")).agg(bit_or(bits).alias("_bits"))
    return facts.join(
        broadcast(cells),
        (cell == cells["_cell"]) & (bits.bitwiseAND(cells["_bits"]) == bits),
        "semi",
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their fact rows across partitions."""
    fact_salt, lookup_salts = _build_salt_columns(facts, keys)
    replicated = lookup.withColumn("_salt", lookup_salts)
    return (
        facts.withColumn("_salt", fact_salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _build_salt_columns(facts: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
    """Return the salt expression for fact rows and the generator that replicates lookup rows per salt.

    Hot keys are detected by counting key hashes. There are at most a few hundred, and only their
    lookup rows are replicated. The salt is derived from the source partition ID: it separates even
    exact duplicates and, unlike a random salt, is deterministic across task retries.
    """
    key_hash = xxhash64(*keys)
    counts = facts.groupBy(key_hash.alias("key_hash")).count()
    hot_threshold = counts.agg(
        greatest(F.sum("count") * HOT_KEY_SHARE, lit(2))
    ).scalar()
    hot_hashes = [
        row.key_hash for row in counts.filter(col("count") >= hot_threshold).collect()
    ]
    is_hot = key_hash.isin(hot_hashes)
    n_salts = get_shuffle_partitions(facts.sparkSession)
    fact_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    return fact_salt, explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))


@contextmanager
def repeated_join(
    facts: DataFrame,
    largest: SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    times: int = 1,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable :func:`lookup_join` of ``facts`` for ``times`` tables, none larger than ``largest``.

    Every broadcast passes through the driver, so the tables' combined size must fit the threshold.
    Otherwise ``facts`` is salted, shuffled and sorted once, then cached for reuse.
    """
    spark = facts.sparkSession
    if largest.n_bytes * times <= get_broadcast_threshold(spark):
        yield lambda lookup: facts.join(broadcast(lookup), list(keys), how)
        return
    fact_salt, lookup_salts = _build_salt_columns(facts, keys)
    join_keys = [*keys, "_salt"]
    salted_df = facts.withColumn("_salt", fact_salt).repartition(
        get_shuffle_partitions(spark), *join_keys
    )
    with cached(salted_df.sortWithinPartitions(*join_keys)) as cached_df:
        # The merge hint prevents Spark from auto-broadcasting each lookup table.
        yield lambda lookup: cached_df.join(
            lookup.withColumn("_salt", lookup_salts).hint("merge"), join_keys, how
        ).drop("_salt")


def next_event_join(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Add to each probe the earliest ``event_time`` of its key at or after its ``probe_time``.

    This forward as-of join unions probes and events into one timeline per key and scans it in
    reverse, which avoids pairing each probe with every later event for its key.
    """
    timeline = (
        probes.select(key, probe_time)
        .unionByName(
            events.select(key, col(event_time).alias(probe_time), event_time),
            allowMissingColumns=True,
        )
        .groupBy(key, probe_time)
        .agg(
            F.min(event_time).alias(event_time),
            bool_or(isnull(event_time)).alias("_is_probed"),
        )
    )
    timeline_with_next = with_preceding_aggregate(
        materialize(timeline),
        name="_next",
        aggregate=F.min,
        value=event_time,
        keys=[key],
        position=-unix_micros(probe_time),
        block_width=_TIMELINE_BLOCK_MICROS,
    )
    next_events = timeline_with_next.filter("_is_probed").select(
        key, probe_time, coalesce(event_time, "_next").alias(event_time)
    )
    return lookup_join(probes, next_events, [key, probe_time], "left")
