"""Earliest-deadline-first scheduling of unit-time jobs, without iterating over the slots.

The slots that a set of jobs fills depend only on their release times, and lower-priority jobs never
delay higher-priority ones. Jobs are therefore ranked by deadline and recursively bisected: a slot goes
to the high-priority half if a running sum shows that one of its jobs is waiting, and to the low-priority
half otherwise. Each bisection determines one more bit of the rank of the job assigned to each slot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    getbit,
    greatest,
    least,
    lit,
    max_by,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tagtide.llm.offsets import with_offset
from tagtide.staging import materialize, materialize_with_metrics

# Groups of up to 2 ** _TASK_BITS jobs are scheduled within a single task. Larger groups span tasks.
_TASK_BITS = 12


def assign_slots(jobs: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    """Add ``slot``, assigning each slot to the waiting job with the earliest ``deadline``.

    A job is eligible from its ``release`` time, and ``tiebreak_cols`` orders jobs with equal deadlines.
    A slot stays empty if no job is waiting.
    """
    ranked, metrics = materialize_with_metrics(
        _with_row_number(jobs, ["deadline", *tiebreak_cols], "rank"), n_jobs=count("*")
    )
    releases = ranked.select(
        col("release").alias("time"), lit(False).alias("is_slot"), "rank"
    )
    events = releases.unionByName(
        _filled_slots(ranked).withColumns({"is_slot": lit(True), "rank": lit(0)})
    )
    n_bits = max(metrics["n_jobs"] - 1, 0).bit_length()

    if n_bits > _TASK_BITS:
        events = materialize(
            events.repartitionByRange(*events.columns).withColumn(
                "part", spark_partition_id()
            )
        )
    for bit in reversed(range(_TASK_BITS, n_bits)):
        balances = _with_balance(events, bit)
        with_backlog = balances.join(
            _count_waiting_jobs(balances), ["part", "group"], "left"
        )
        events = materialize(_bisect_groups(with_backlog, bit, zeroifnull("waiting")))

    events = events.withColumn("part", shiftright("rank", _TASK_BITS)).repartition(
        "part"
    )
    for bit in reversed(range(min(n_bits, _TASK_BITS))):
        events = _bisect_groups(_with_balance(events, bit), bit, lit(0))
    slots = materialize(
        events.filter("is_slot").select("rank", col("time").alias("slot"))
    )
    return ranked.join(slots, "rank").drop("rank")


def _with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    return (
        with_offset(df.withColumn("_one", lit(1)), "_one", order_by)
        .drop("_one")
        .withColumnRenamed("offset", output_col)
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _filled_slots(jobs: DataFrame) -> DataFrame:
    """Return the ``time`` of each filled slot: its index among filled slots plus the number of earlier empty slots."""
    queue = _with_row_number(
        jobs.select("release", "rank"), ["release", "rank"], "place"
    )
    queue = queue.withColumns(
        {"part": shiftright("place", _TASK_BITS), "gap": col("release") - col("place")}
    )
    partition_gaps = queue.groupBy("part").agg(F.max("gap").alias("gap"))
    preceding_gaps = partition_gaps.select(
        "part",
        F.max("gap").over(_preceding_rows(Window.orderBy("part"))).alias("earlier_gap"),
    )
    n_empty = greatest(
        "earlier_gap", F.max("gap").over(Window.partitionBy("part").orderBy("place"))
    )
    return queue.join(preceding_gaps, "part").select(
        (col("place") + n_empty).alias("time")
    )


def _event_time_window() -> WindowSpec:
    return Window.partitionBy("part", "group").orderBy("time", "is_slot", "rank")


def _with_balance(events: DataFrame, bit: int) -> DataFrame:
    """Add the ``group`` to bisect and its running ``balance`` per partition: high-priority releases minus slots."""
    delta = when(col("is_slot"), -1).otherwise(1 - getbit("rank", lit(bit)))
    balance = F.sum(delta).over(
        _event_time_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return events.withColumn("group", shiftright("rank", bit + 1)).withColumn(
        "balance", balance
    )


def _count_waiting_jobs(balances: DataFrame) -> DataFrame:
    """Count each group's high-priority jobs ``waiting`` at the start of each partition, omitting zero counts."""
    closing_balance = max_by("balance", struct("time", "is_slot", "rank"))
    partition_stats = balances.groupBy("part", "group").agg(
        closing_balance.alias("last"), F.min("balance").alias("least")
    )
    preceding = _preceding_rows(Window.partitionBy("group").orderBy("part"))
    opening_balances = partition_stats.withColumn(
        "opening", zeroifnull(F.sum("last").over(preceding))
    )
    n_waiting = col("opening") - least(
        lit(0), F.min(col("opening") + col("least")).over(preceding)
    )
    return opening_balances.select("part", "group", n_waiting.alias("waiting")).filter(
        col("waiting") > 0
    )


def _bisect_groups(balances: DataFrame, bit: int, n_waiting: Column) -> DataFrame:
    """Set ``bit`` in the rank of slots with no high-priority job waiting, i.e. where the balance hits a new minimum."""
    is_low_priority = col("balance") < least(
        -n_waiting, F.min("balance").over(_preceding_rows(_event_time_window()))
    )
    rank = col("rank") + shiftleft(is_low_priority.cast("bigint"), bit)
    return balances.select("time", "is_slot", rank.alias("rank"), "part")
