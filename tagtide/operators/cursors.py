"""Timestamp cursors that prevent duplicate deliveries in a keyword's feed.

A keyword's cursor is the earliest post timestamp still accepted. A poll delivers the matches at or
after the cursor's value before that poll, then advances the cursor to one second past the latest
match. Although this looks sequential, the cursor before a poll is just a running maximum over earlier
polls, so any number of polls and keywords can be processed at once from one row per keyword and poll.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, some, stack, unix_micros

from tagtide.functions.values import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    add_seconds,
    timestamp_literal,
)
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordering import with_preceding_aggregate
from tagtide.staging import SizedDataFrame

# `since` is the current cursor. More rows from `last_poll` may still arrive, and must be compared with
# the cursor's value before that poll.
CURSOR_STATE_SCHEMA = "keyword string, since timestamp, last_poll timestamp, since_before_last_poll timestamp"

_BEFORE_ALL_POLLS = -(2**62)


def cursor_after(posted_at: Column) -> Column:
    """Return the cursor value after delivering a post with the given timestamp."""
    return add_seconds(posted_at, 1)


def starting_cursors(
    keywords: DataFrame, saved_cursors: DataFrame, start: str
) -> DataFrame:
    """Return ``keyword, since`` for each keyword in either table, using its latest saved cursor or else ``start``.

    ``is_followed`` indicates whether the keyword is in ``keywords``.
    """
    return (
        keywords.select("keyword")
        .unionByName(saved_cursors.select("keyword", "since"), allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            coalesce(F.max("since"), timestamp_literal(start)).alias("since"),
            some(isnull("since")).alias("is_followed"),
        )
    )


def poll_cursors(candidates: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Compute the prior ``cursor`` (null if none) and the poll's own high-water mark ``reach`` per keyword and poll.

    ``candidates`` contains matches with ``keyword``, ``poll`` and ``posted_at``. ``state`` follows
    ``CURSOR_STATE_SCHEMA`` and summarizes all earlier polls.
    """
    updates = candidates.select(
        "keyword", "poll", cursor_after(col("posted_at")).alias("reach")
    )
    if state is not None:
        past_polls = stack(
            lit(2),
            lit(None).cast("timestamp"),
            "since_before_last_poll",
            "last_poll",
            "since",
        )
        updates = updates.unionByName(
            state.select("keyword", past_polls.alias("poll", "reach"))
        )
    return with_preceding_aggregate(
        updates.groupBy("keyword", "poll").agg(F.max("reach").alias("reach")),
        name="cursor",
        aggregate=F.max,
        value="reach",
        keys=["keyword"],
        position=coalesce(unix_micros("poll"), lit(_BEFORE_ALL_POLLS)),
        block_width=SECONDS_PER_HOUR * MICROS_PER_SECOND,
    )


def with_lateness(
    candidates: DataFrame, cursors: DataFrame | SizedDataFrame
) -> DataFrame:
    """Add ``is_late``, which flags candidates posted before their cursor from :func:`poll_cursors`."""
    is_late = coalesce(col("posted_at") < col("cursor"), lit(False))
    return lookup_join(candidates, cursors, ["keyword", "poll"]).select(
        *candidates.columns, is_late.alias("is_late")
    )


def cursor_state(cursors: DataFrame) -> DataFrame:
    """Return the state (``CURSOR_STATE_SCHEMA``) after all polls in the output of :func:`poll_cursors`."""
    return furthest_state(
        cursors.withColumnsRenamed(
            {"reach": "since", "poll": "last_poll", "cursor": "since_before_last_poll"}
        )
    )


def furthest_state(states: DataFrame) -> DataFrame:
    """Return one row per keyword with the maximum of every other column, since cursors never move backward."""
    return states.groupBy("keyword").agg(
        *(F.max(name).alias(name) for name in states.columns if name != "keyword")
    )
