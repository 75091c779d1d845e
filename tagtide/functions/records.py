"""Serialize records as JSON and parse simple records without leaving the JVM.

A record is a dictionary serialized as JSON or as a Python literal. ``from_json`` alone is too
lenient for input from an unknown producer (it ignores trailing text and coerces ``3.0`` or ``[1]``
to strings) and also too strict (it rejects ``None``). A regex therefore first rewrites the fields
of a *simple* record, one with standard escapes and shallow nesting, for ``from_json`` to parse::

    {'id': 7, 'geo': None, 'tweet': 'oi'}    becomes    {'id':[7], 'geo':[], 'tweet':['oi']}
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    get,
    get_json_object,
    is_valid_utf8,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

from tagtide.functions.arrays import bind_once

# By default, Spark truncates JSON timestamps to milliseconds and uses the session time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_MAX_SIMPLE_NESTING = 2
_INTEGER = r"(?:0|-?[1-9][0-9]{0,99}+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_CODE_POINT = r"u(?![dD][89a-fA-F])\p{XDigit}{4}"
_SURROGATE_PAIR = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"


def _quoted_string_pattern(quote: str, escapes: str) -> str:
    return rf"{quote}(?:[^{quote}\\\x00-\x1F]++|\\(?:{escapes}))*+{quote}"


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    return rf"\{opening}(?:{item}(?:, ?+(?!\{closing})|(?=\{closing})))*+\{closing}"


_JSON_STRING = _quoted_string_pattern(
    '"', rf'["\\/bfnrt]|{_CODE_POINT}|{_SURROGATE_PAIR}'
)
_LITERAL_STRING = "(?:{}|{})".format(
    *(
        _quoted_string_pattern(quote, rf"""['"\\bfnrt]|{_CODE_POINT}""")
        for quote in "'\""
    )
)


def _wrap_values_in_arrays(
    text: Column, string: str, constants: str, integers: bool
) -> Column:
    """Wrap each string value (and integer, if ``integers``) in an array and replace other values with ``[]``.

    Everything from the first unsupported field onward is discarded, which leaves the record unterminated.
    """
    scalar = f"{string}|{_NUMBER}|{constants}"
    value = f"(?:{scalar})"
    for _ in range(_MAX_SIMPLE_NESTING):
        list_pattern = _delimited_list_pattern("[", value, "]")
        dict_pattern = _delimited_list_pattern("{", f"{string}: ?+{value}", "}")
        value = f"(?:{scalar}|{list_pattern}|{dict_pattern})"
    key = rf"(?:\A\{{|,) ?+{string}:"
    captured_value = f"{string}|{_INTEGER}" if integers else string
    field = rf"({key}) ?+(?:({captured_value})|{value})(?:(?=,)|(\}})\z)"
    return regexp_replace(text, rf"\G(?:{field}|(?s:.++))", "$1[$2]$3")


def parse_simple_record(
    text: Column, fields: Sequence[str], literals: bool, integers: bool
) -> Column:
    """Extract top-level fields from a simple record as a string array; return null for any other input.

    Strings are returned unchanged and, if ``integers`` is set, integers as decimal strings. Missing
    fields and all other values are null. For duplicate keys, the last value is used.
    """
    wrapped = when(
        text.startswith('{"'),
        _wrap_values_in_arrays(text, _JSON_STRING, "true|false|null", integers),
    )
    if literals:
        wrapped = wrapped.when(
            text.startswith("{'"),
            _wrap_values_in_arrays(text, _LITERAL_STRING, "True|False|None", integers),
        )
    schema = ", ".join(
        [*(f"{field} array<string>" for field in fields), "_unclosed string"]
    )

    def unwrap_values(record: Column) -> Column:
        is_valid = record.isNotNull() & record["_unclosed"].isNull()
        return when(is_valid, array(*(get(record[field], 0) for field in fields)))

    return bind_once(
        from_json(wrapped, schema, {"columnNameOfCorruptRecord": "_unclosed"}),
        unwrap_values,
    )


def parse_simple_envelope(payload: Column, field: str) -> Column:
    """Extract the string ``field`` from a UTF-8 JSON object with only that field; return null for other payloads."""
    text = payload.cast("string")
    is_simple = is_valid_utf8(text) & text.rlike(
        rf'\A\{{"{field}": ?+{_JSON_STRING}\}}\z'
    )
    return when(is_simple, get_json_object(text, f"$.{field}"))


def encode_envelope(record: Column, field: str) -> Column:
    """Encode a message payload: a UTF-8 JSON object whose only field contains the record as a JSON string."""
    return to_json(struct(to_json(record, JSON_OPTIONS).alias(field))).cast("binary")


def decode_envelope(payload: Column, field: str, schema: str) -> Column:
    """Decode a payload from :func:`encode_envelope`. Skips validation for speed and fails on malformed records."""
    text = coalesce(
        get_json_object(payload.cast("string"), f"$.{field}"), lit("no envelope")
    )
    return from_json(text, schema, {"mode": "FAILFAST", **JSON_OPTIONS})
