"""Encoding and decoding of messages on the request and post topics.

A message is a UTF-8 JSON object, the *envelope*, with one string field that holds a *record*.
Records are written as JSON. Legacy producers serialize them as Python literals; both formats are read.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    get,
    isnull,
    lit,
    struct,
    when,
)

from tagtide.functions.cleaning import is_blank
from tagtide.functions.records import (
    parse_simple_envelope,
    parse_simple_record,
    decode_envelope,
    encode_envelope,
)
from tagtide.kernels.records import read_message
from tagtide.sources.schemas import DELIVERY_SCHEMA, PUBLISHED_COLUMNS
from tagtide.staging import with_column_no_pushdown

# Wire-format field names for the two envelopes and for the keyword within a request.
REQUEST_FIELD = "content"
POST_FIELD = "line"
KEYWORD_FIELD = "search_str"

OK = "ok"


def _parse_messages(
    messages: DataFrame, envelope_field: str, fields: Sequence[str], integers: bool
) -> DataFrame:
    """Add ``_record``, an array of the values of ``fields``, and ``_failure``, the reason if parsing fails.

    Simple messages are parsed in the JVM. Only malformed or complex ones fall back to a Python UDF.
    """

    @arrow_udf("members array<string>")
    def parse_fallback(payloads: pa.Array) -> pa.Array:
        records = [
            read_message(data, envelope_field, fields, integers) if data else None
            for data in payloads.to_pylist()
        ]
        return pa.array(records, pa.struct({"members": pa.list_(pa.string())}))

    df = messages.withColumn(
        "_text", parse_simple_envelope(col("payload"), envelope_field)
    )
    df = with_column_no_pushdown(
        df,
        "_plain",
        parse_simple_record(col("_text"), fields, literals=True, integers=integers),
    )
    needs_fallback = isnull("_plain")
    df = with_column_no_pushdown(
        df, "_unusual", parse_fallback(when(needs_fallback, col("payload")))
    )
    record = coalesce("_plain", "_unusual.members")
    failure = when(needs_fallback & isnull("_unusual"), "bad_envelope").when(
        record.isNull(), "bad_record"
    )
    return df.withColumns({"_record": record, "_failure": failure})


def decode_requests(messages: DataFrame) -> DataFrame:
    """Add ``status`` and, for ``ok`` rows, the ``keyword`` exactly as the client typed it.

    The other statuses are ``bad_envelope``, ``bad_record``, ``no_keyword`` and ``blank``.
    """
    keyword = get("_record", 0)
    failure = coalesce(
        "_failure",
        when(keyword.isNull(), "no_keyword").when(is_blank(keyword), "blank"),
    )
    return _parse_messages(
        messages, REQUEST_FIELD, [KEYWORD_FIELD], integers=False
    ).select(
        *messages.columns,
        coalesce(failure, lit(OK)).alias("status"),
        when(failure.isNull(), keyword).alias("keyword"),
    )


def decode_posts(
    messages: DataFrame, columns: Sequence[str] = PUBLISHED_COLUMNS
) -> DataFrame:
    """Add ``status`` (``ok``, ``bad_envelope`` or ``bad_record``) and the given fields as string columns.

    Strings are unchanged, integers become decimal strings, and any other value becomes null.
    """
    return _parse_messages(messages, POST_FIELD, columns, integers=True).select(
        *messages.columns,
        coalesce("_failure", lit(OK)).alias("status"),
        *(get("_record", index).alias(name) for index, name in enumerate(columns)),
    )


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid messages, without their status and payload."""
    return decoded.filter(col("status") == OK).drop("status", "payload")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their rejection reason and raw payload."""
    return decoded.filter(col("status") != OK).selectExpr(
        "msg_id", "sent_at", "status AS reason", "payload"
    )


def get_earliest_requests(decoded: DataFrame) -> DataFrame:
    """Return each ``keyword`` with ``requested_at``, the time of its earliest valid request."""
    return (
        filter_accepted(decoded)
        .groupBy("keyword")
        .agg(F.min("sent_at").alias("requested_at"))
    )


def encode_requests(keywords: DataFrame) -> DataFrame:
    """Encode each row's ``keyword`` as a request ``payload``."""
    return keywords.select(
        encode_envelope(
            struct(col("keyword").alias(KEYWORD_FIELD)), REQUEST_FIELD
        ).alias("payload")
    )


def encode_posts(df: DataFrame) -> DataFrame:
    """Encode all columns of each row as a post ``payload``."""
    return df.select(encode_envelope(struct(*df.columns), POST_FIELD).alias("payload"))


def encode_deliveries(matches: DataFrame, time_col: str) -> DataFrame:
    """Encode matches as post payloads that include the matched ``keyword`` and the delivery time."""
    return encode_posts(
        matches.select(
            *PUBLISHED_COLUMNS, "keyword", col(time_col).alias("delivered_at")
        )
    )


def read_back(messages: DataFrame, envelope_field: str, schema: str) -> DataFrame:
    """Decode messages encoded by this library into columns, followed by the ``payload`` as a string."""
    records = messages.withColumn(
        "_record", decode_envelope(col("payload"), envelope_field, schema)
    )
    return records.select("_record.*", col("payload").cast("string"))


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming feed messages into the client-facing delivery schema."""
    return read_back(messages, POST_FIELD, DELIVERY_SCHEMA).drop("payload")
