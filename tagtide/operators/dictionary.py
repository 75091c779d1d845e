"""Order-preserving table lookups for the words in an array column."""

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from tagtide.functions.arrays import constant_array, bind_once
from tagtide.operators.joins import salted_join
from tagtide.session import get_broadcast_threshold
from tagtide.staging import materialize, size_in_bytes, with_column_no_pushdown

INLINE_BYTES = 2 * 1024 * 1024
_INLINE_ENTRIES = 50_000
_INLINE_ENTRY_BYTES = 512
_ENTRIES_PER_BUCKET = 4

Key = Callable[[Column], Column]


def _with_projection_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator so that the next projection runs on the executors.

    Spark evaluates projections over local data, such as a pandas DataFrame, during planning and before
    constant folding. Without the barrier it would reparse an inlined table for every word.
    """
    return with_column_no_pushdown(df, "_once", lit(True)).drop("_once")


class Dictionary:
    """A two-column lookup table of string keys and their values. Duplicate keys must have the same value.

    Exploding text into words, joining and regrouping shuffles the corpus several times, so
    that is the last resort. The lookup strategy depends on the table's measured size:

    * up to ``INLINE_BYTES``, it is inlined as a query constant and probed by hash in the JVM;
    * up to the broadcast threshold, it is broadcast and probed one Arrow batch at a time;
    * above that, the words are looked up with a salted join and regrouped.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.toDF("key", "value")
        self._value_type = self._entries.schema["value"].dataType
        self._entry_bytes = size_in_bytes(struct("key", "value"), self._entries.schema)
        self._broadcast_limit = get_broadcast_threshold(entries.sparkSession)

    @classmethod
    def of_keys(cls, keys: DataFrame) -> "Dictionary":
        """Build a dictionary that maps each key in a single-column table to true."""
        return cls(keys.withColumn("listed", lit(True)))

    def translate(
        self, df: DataFrame, words: Column, name: str, default: Key | None = None
    ) -> DataFrame:
        """Add an array column with each word's value. Unknown words map to ``default(word)``, or null if unset."""

        def value_or_default(word: Column, value: Column) -> Column:
            return coalesce(value, default(word)) if default else value

        if self._inline_value:
            values = transform(
                words, lambda word: value_or_default(word, self._inline_value(word))
            )
            return _with_projection_barrier(df).withColumn(name, values)
        values_df = self._with_values(df, words)
        values = (
            zip_with(words, "_values", value_or_default) if default else col("_values")
        )
        return values_df.withColumn(name, values).drop("_values")

    def unknown(
        self, df: DataFrame, words: Column, name: str, key: Key = lambda word: word
    ) -> DataFrame:
        """Add an array column of the words whose ``key`` is not in the table, preserving order and duplicates."""
        if self._inline_value:
            unmatched = F.filter(
                words, lambda word: self._inline_value(key(word)).isNull()
            )
            return _with_projection_barrier(df).withColumn(name, unmatched)
        values_df = self._with_values(df, transform(words, lambda word: key(word)))
        unmatched = bind_once(
            col("_values"),
            lambda values: F.filter(words, lambda _, i: get(values, i).isNull()),
        )
        return values_df.withColumn(name, unmatched).drop("_values")

    @cached_property
    def _inline_value(self) -> Key | None:
        """The inline lookup function, or ``None`` if a bounded read shows that the table is too large to inline."""
        entry_fits = self._entry_bytes <= _INLINE_ENTRY_BYTES
        probe_df = self._entries.select(
            when(entry_fits, struct("key", "value"))
            .cast(self._entries.schema.toNullable())
            .alias("entry"),
            F.hash("key").alias("hash"),
            self._entry_bytes.alias("n_bytes"),
        )
        head = probe_df.limit(_INLINE_ENTRIES + 1).toArrow()
        is_complete = len(head) <= _INLINE_ENTRIES and not head["entry"].null_count
        if not is_complete or head["n_bytes"].to_numpy().sum() > min(
            INLINE_BYTES, self._broadcast_limit
        ):
            return None
        # Spark map lookups are linear scans, so hash the entries into many small maps.
        buckets = [{} for _ in range(len(head) // _ENTRIES_PER_BUCKET + 1)]
        keys, values = head["entry"].flatten()
        for key_hash, key, value in zip(
            head["hash"].to_pylist(), keys.to_pylist(), values.to_pylist()
        ):
            buckets[key_hash % len(buckets)][key] = value
        hash_table = constant_array(
            buckets, ArrayType(MapType(StringType(), self._value_type))
        )
        return lambda key: try_element_at(
            get(hash_table, pmod(F.hash(key), lit(len(buckets)))), key
        )

    @cached_property
    def _fits_broadcast(self) -> bool:
        return (
            self._entries.agg(F.sum(self._entry_bytes)).first()[0]
            <= self._broadcast_limit
        )

    @cached_property
    def _broadcast_values(self) -> Callable[[str], Column]:
        broadcast_entries = self._entries.sparkSession.sparkContext.broadcast(
            [column.combine_chunks() for column in self._entries.toArrow().columns]
        )

        @arrow_udf(ArrayType(self._value_type))
        def look_up(words: pa.Array) -> pa.Array:
            keys, values = broadcast_entries.value
            matched_values = values.take(pc.index_in(words.values, value_set=keys))
            return pa.ListArray.from_arrays(
                words.offsets, matched_values, mask=words.is_null()
            )

        return look_up

    def _with_values(self, df: DataFrame, keys: Column) -> DataFrame:
        if self._fits_broadcast:
            # Spark can fail to plan a Python UDF whose argument contains inlined array lambdas.
            keyed_df = with_column_no_pushdown(df, "_keys", keys)
            return keyed_df.withColumn("_values", self._broadcast_values("_keys")).drop(
                "_keys"
            )
        indexed_df = materialize(
            df.withColumns({"_row": monotonically_increasing_id(), "_keys": keys})
        )
        words = indexed_df.select("_row", posexplode("_keys").alias("position", "key"))
        regrouped_df = (
            salted_join(words, self._entries.distinct(), ["key"], "left")
            .groupBy("_row")
            .agg(
                sort_array(collect_list(struct("position", "value")))["value"].alias(
                    "_values"
                )
            )
        )
        values = when(col("_keys").isNotNull(), coalesce("_values", array()))
        return indexed_df.join(regrouped_df, "_row", "left").select(
            *df.columns, values.alias("_values")
        )
