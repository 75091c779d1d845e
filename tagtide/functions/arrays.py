"""Row-level array expressions that require no shuffle."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    from_json,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression for every element when it appears inside an array lambda,
    which takes quadratic time on long texts. Binding it to a lambda variable prevents that.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def constant_array(values: list, data_type: ArrayType | str) -> Column:
    """Build an array column from a single literal; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values, ensure_ascii=False)), data_type)


def value_counts(values: Column) -> Column:
    """Count each distinct non-null element, returning ``struct<value, count>`` entries sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        boundaries = F.filter(
            sequence(lit(0), array_size(sorted_values)),
            lambda i: ~get(sorted_values, i).eqNullSafe(get(sorted_values, i - 1)),
        )
        return bind_once(
            boundaries,
            lambda starts: transform(
                F.slice(starts, 2, array_size(starts)),
                lambda end, i: struct(
                    get(sorted_values, end - 1).alias("value"),
                    (end - get(starts, i)).alias("count"),
                ),
            ),
        )

    return bind_once(sort_array(values), run_length_encode)


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum element."""
    return (array_position(values, array_max(values)) - 1).cast("int")
