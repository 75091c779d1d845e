"""Parsing of raw collector output into typed posts. A *sighting* is a snapshot of a post from one poll."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    isnull,
    shiftright,
    struct,
    when,
)

from tagtide.functions.records import parse_simple_record
from tagtide.functions.values import parse_unsigned_bigint
from tagtide.kernels.records import read_line
from tagtide.sources.schemas import OPTIONAL_POST_COLUMNS, POST_COLUMNS
from tagtide.staging import with_column_no_pushdown

# Columns that determine the latest snapshot of a post, in order of precedence.
RECENCY_COLUMNS = ("polled_at", "nlikes", "nretweets", "tweet", "username")

# The high bits of a post id encode its creation time; ids equal above this bit span about nine hours.
_ID_RANGE_BITS = 47


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into the nine post columns, with a rejection ``reason`` if it is invalid.

    A line must be one complete JSON object with a string or an integer for every column except
    ``id`` and ``tweet``. Other fields are ignored. Only malformed or complex lines fall back to a Python UDF.
    """

    @arrow_udf("array<string>")
    def parse_fallback(texts: pa.Array) -> pa.Array:
        posts = [
            read_line(text, POST_COLUMNS) if text else None
            for text in texts.to_pylist()
        ]
        return pa.array(posts, pa.list_(pa.string()))

    line = col("raw_line")
    parsed = with_column_no_pushdown(
        lines,
        "_plain",
        parse_simple_record(line, POST_COLUMNS, literals=False, integers=True),
    )
    parsed = with_column_no_pushdown(
        parsed,
        "_post",
        coalesce("_plain", parse_fallback(when(isnull("_plain"), line))),
    )
    values = {name: get("_post", index) for index, name in enumerate(POST_COLUMNS)}
    reason = when(isnull("_post"), "not_a_json_object")
    for name, value in values.items():
        if name not in OPTIONAL_POST_COLUMNS:
            reason = reason.when(value.isNull(), f"missing_{name}")
    return parsed.withColumns({**values, "reason": reason}).drop("_plain", "_post")


def parse_bigint_columns(posts: DataFrame, *columns: str) -> DataFrame:
    """Parse the given string columns as bigint. Values that are not unsigned integers become null."""
    return posts.withColumns(
        {name: parse_unsigned_bigint(col(name)) for name in columns}
    )


def latest_per_id(df: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate by ``id``, keeping the greatest tuple of ``fields``; nulls rank lowest.

    Uses an aggregate rather than a window, so heavily duplicated ids are reduced before the shuffle.
    """
    return (
        df.groupBy("id")
        .agg(F.max(struct(*fields)).alias("latest"))
        .select("id", "latest.*")
    )


def id_range() -> Column:
    """Return the range bucket of the numeric ``id``, used to partition post tables."""
    return shiftright("id", _ID_RANGE_BITS)
