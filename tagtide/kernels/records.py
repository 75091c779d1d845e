"""Fallback record parsing using the standard library. Input is parsed, never executed."""

import ast
import json
import warnings
from collections.abc import Sequence

_PARSE_ERRORS = (
    ValueError,
    SyntaxError,
    TypeError,
    OverflowError,
    RecursionError,
    MemoryError,
)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except _PARSE_ERRORS:
        return None


def _try_parse_literal(text: str) -> object:
    try:
        with warnings.catch_warnings(action="ignore"):
            tree = ast.parse(text.lstrip(" \t"), mode="eval")
        # literal_eval allows set() as a special case, but records must not contain any calls.
        if "(" in text and any(isinstance(node, ast.Call) for node in ast.walk(tree)):
            return None
        return ast.literal_eval(tree)
    except _PARSE_ERRORS:
        return None


def _as_text(value: object, integers: bool) -> str | None:
    if isinstance(value, str):
        # Escape sequences can produce lone surrogates, which cannot be encoded as UTF-8.
        return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    try:
        return str(value) if integers and type(value) is int else None
    except ValueError:
        return None


def _members(
    record: object, fields: Sequence[str], integers: bool
) -> list[str | None] | None:
    return (
        [_as_text(record.get(name), integers) for name in fields]
        if isinstance(record, dict)
        else None
    )


def read_line(line: str, fields: Sequence[str]) -> list[str | None] | None:
    """Extract the given fields as strings, or return ``None`` if the line is not a JSON object."""
    return _members(_try_parse_json(line), fields, integers=True)


def read_message(
    payload: bytes, envelope_field: str, fields: Sequence[str], integers: bool
) -> dict | None:
    """Parse a message payload, returning ``None`` if the envelope is invalid.

    The result's ``members`` entry holds the field values as strings, or ``None`` if the record is not a dictionary.
    """
    try:
        envelope = _try_parse_json(payload.decode())
    except UnicodeDecodeError:
        return None
    (text,) = _members(envelope, [envelope_field], integers=False) or [None]
    if text is None:
        return None
    record = _try_parse_json(text)
    return {
        "members": _members(
            _try_parse_literal(text) if record is None else record, fields, integers
        )
    }
