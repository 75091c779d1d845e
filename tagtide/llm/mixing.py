"""Mix sources to target weights with Pfair scheduling, using only built-in Spark functions.

Each source is shuffled and split into equal-sized blocks. For a source with weight w, block j (from 0)
is released at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to
the released block with the earliest deadline. After any t slots, each source's block count differs
from ``w * t`` by less than one. See Baruah et al., "Proportionate Progress" (1996).

Weights, blocks and slots are all DataFrames, and releases and deadlines use integer arithmetic.
"""

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    least,
    length,
    lit,
    posexplode,
    raise_error,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.functions.arrays import constant_array
from tagtide.llm.corpus import Corpus, temp_column_name
from tagtide.llm.deadlines import assign_slots
from tagtide.llm.offsets import with_offset
from tagtide.operators.joins import lookup_join
from tagtide.staging import materialize, materialize_with_metrics

# Key for the fallback weight shared by all sources without an explicit weight.
OTHER_SOURCES = None
_SHARED_LANE = "shared"
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
_BLOCKS_PER_BATCH = 1024

Weights = Mapping[str | None, float] | DataFrame


def capped_weights(docs: DataFrame, cap: float = 2.0) -> DataFrame:
    """Return ``source, chars``: each source's character count, capped at ``cap`` times the mean.

    This downsamples dominant sources and never requests more data than a source has.
    """
    if not cap > 0:
        raise ValueError("the cap must be positive")
    by_source = docs.groupBy(_source().alias("source")).agg(
        F.sum(_document_size()).alias("size")
    )
    sizes, metrics = materialize_with_metrics(by_source, mean=zeroifnull(avg("size")))
    return sizes.select(
        "source", ceil(least("size", lit(cap * metrics["mean"]))).alias("chars")
    )


def schedule_documents(
    docs: DataFrame, weights: Weights, block_chars: int = 4096, seed: int = 42
) -> DataFrame:
    """Assign each document a position in a mix where each ``source`` gets its target share of characters.

    A document's size is its text length plus one, and it belongs to the block in which it starts. A
    null source is treated as ``""``. The mix ends at the first slot whose source has run out of blocks;
    the remaining blocks get later slots, each between its release and its deadline.

    Weights in a mapping are used exactly as written. In a DataFrame like that of :func:`capped_weights`,
    a source's weight is its ``chars`` rounded up to whole blocks. A partial block still needs a full
    slot, so rounding up includes all of those characters in the mix, even for very small sources.

    Adds ``target_weight``, ``block``, ``release``, ``deadline``, ``slot``, ``mix_position`` (a unique
    character offset) and ``in_mix``. For a source with no weight, ``in_mix`` is false and the rest are null.
    """
    corpus = Corpus(docs)
    return corpus.attach(_compute_slots(corpus, weights, block_chars, seed))


def mix(
    docs: DataFrame, weights: Weights, block_chars: int = 4096, seed: int = 42
) -> DataFrame:
    """Return the documents selected by :func:`schedule_documents`, in mix order, without adding columns."""
    corpus = Corpus(docs)
    position_col = temp_column_name()
    selected = _compute_slots(corpus, weights, block_chars, seed).filter("in_mix")
    positioned_docs = corpus.attach(
        selected.select("key", col("mix_position").alias(position_col))
    )
    return (
        positioned_docs.filter(col(position_col).isNotNull())
        .orderBy(position_col)
        .drop(position_col)
    )


def _source() -> Column:
    return coalesce(col("source").cast("string"), lit(""))


def _document_size() -> Column:
    return zeroifnull(length("text")).cast("bigint") + 1


def _lane_key() -> Column:
    """Build a non-null join key for ``source`` that sorts ``OTHER_SOURCES`` last."""
    return coalesce(concat(lit("own "), col("source")), lit(_SHARED_LANE))


def _integer_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _integer_div(dividend + divisor - 1, divisor)


def _to_integer_weights(weights: Mapping[str | None, float]) -> list[int]:
    if not sum(weights.values()) > 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    unit = Fraction(
        math.gcd(*(weight.numerator for weight in exact_weights)),
        math.lcm(*(weight.denominator for weight in exact_weights)),
    )
    if sum(exact_weights) / unit >= 10**38:
        raise ValueError("the weights span more than 38 digits")
    return [int(weight / unit) for weight in exact_weights]


def _build_lane_shares(
    spark: SparkSession, weights: Weights, block_chars: int
) -> tuple[DataFrame, dict]:
    """Return ``lane, share`` for positive weights, plus their ``total`` and the ``fallback`` lane for unlisted sources."""
    if isinstance(weights, DataFrame):
        chars = when(
            F.sum("chars") < 0, raise_error("weights must not be negative")
        ).otherwise(F.sum("chars"))
        shares = weights.groupBy("source").agg(
            _ceil_div(chars, block_chars).alias("share")
        )
    else:
        share_strings = constant_array(
            [str(share) for share in _to_integer_weights(weights)], "array<string>"
        )
        sources = posexplode(constant_array(list(weights), "array<string>")).alias(
            "place", "source"
        )
        shares = (
            spark.range(1)
            .select(sources)
            .withColumn("share", get(share_strings, col("place")))
        )
    lanes = shares.select(
        _lane_key().alias("lane"), col("share").cast(_INTEGER_DECIMAL_TYPE)
    ).filter(col("share") > 0)
    fallback = F.max(when(col("lane") == _SHARED_LANE, col("lane")))
    return materialize_with_metrics(
        lanes, total=zeroifnull(F.sum("share")).cast("string"), fallback=fallback
    )


def _blocks(lanes: DataFrame, total_weight: int) -> DataFrame:
    """Compute the release and deadline of each lane's ``n_blocks`` blocks, plus one sentinel block past the end."""
    batch_start = col("first")
    last_block = col("n_blocks")
    share = col("share")
    batches = lanes.withColumn(
        "first", explode(sequence(lit(0), last_block, lit(_BLOCKS_PER_BATCH)))
    )
    block = explode(
        sequence(batch_start, least(batch_start + _BLOCKS_PER_BATCH - 1, last_block))
    )
    blocks = batches.repartition("lane", "first").withColumn("block", block)
    period = lit(Decimal(total_weight)).cast(_INTEGER_DECIMAL_TYPE)
    return blocks.select(
        "lane",
        "block",
        (share.cast("double") / float(total_weight)).alias("target_weight"),
        _integer_div(col("block") * period, share).alias("release"),
        _ceil_div((col("block") + 1) * period, share).alias("deadline"),
        (col("block") == last_block).alias("is_missing"),
    )


def _compute_slots(
    corpus: Corpus, weights: Weights, block_chars: int, seed: int
) -> DataFrame:
    doc_sizes = corpus.select(
        _source().alias("source"), _document_size().alias("size")
    ).withColumn("lane", _lane_key())
    lanes, lane_metrics = _build_lane_shares(
        doc_sizes.sparkSession, weights, block_chars
    )
    lane = when(col("share").isNotNull(), col("lane")).otherwise(
        lit(lane_metrics["fallback"])
    )
    doc_lanes = materialize(
        lookup_join(doc_sizes, lanes, ["lane"], "left").select(
            "key", "size", lane.alias("lane")
        )
    )
    doc_offsets = with_offset(
        doc_lanes, "size", [xxhash64("key", lit(seed)), "key"], "lane"
    )

    block_counts = doc_lanes.groupBy("lane").agg(
        _ceil_div(F.sum("size"), block_chars).alias("n_blocks")
    )
    total_weight = int(lane_metrics["total"])
    max_numerator = (col("n_blocks") + 2) * float(total_weight)
    overflows = bool_or(
        (max_numerator >= 1e38)
        | (max_numerator / col("share") * block_chars >= 2.0**63)
    )
    lanes_with_counts, overflow_metrics = materialize_with_metrics(
        lanes.join(block_counts, "lane", "left").fillna(0, "n_blocks"),
        overflows=overflows,
    )
    if overflow_metrics["overflows"]:
        raise ValueError("the weights are too far apart for positions of 64 bits")
    first_missing_slot = F.min(when(col("is_missing"), col("slot")))
    blocks, slot_metrics = materialize_with_metrics(
        assign_slots(_blocks(lanes_with_counts, total_weight), ["lane"]),
        end=first_missing_slot,
    )

    doc_blocks = doc_offsets.withColumn(
        "block", _integer_div(col("offset"), block_chars)
    )
    return lookup_join(doc_blocks, blocks, ["lane", "block"], "left").select(
        "key",
        "target_weight",
        when(col("lane").isNotNull(), col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (col("slot") * block_chars + col("offset") % block_chars).alias("mix_position"),
        coalesce(col("slot") < lit(slot_metrics["end"]), lit(False)).alias("in_mix"),
    )
