"""Utilities for controlling DataFrame evaluation: checkpointing, size measurement and parallelism."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tagtide.session import get_broadcast_threshold, ensure_checkpoint_dir

PYTHON_RESULT_KEY = "tagtide.pythonResult"
_WORD_BYTES = 8


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named aggregates over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its measured, rather than estimated, size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)


def size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Return the in-memory size of a value in a Spark row, ignoring padding."""
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(2 * _WORD_BYTES).cast("bigint"),
            lambda acc, element: acc + size_in_bytes(element, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    else:
        return lit(_WORD_BYTES)
    return coalesce(content_bytes, lit(0)) + _WORD_BYTES


def materialize_with_size(rows: DataFrame, **aggregates: Column) -> SizedDataFrame:
    """Materialize the DataFrame, computing its row count, byte size and any extra aggregates in the same pass."""
    row_bytes = sum(
        size_in_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    materialized_df, metrics = materialize_with_metrics(
        rows, n_rows=count("*"), n_bytes=F.sum(row_bytes + _WORD_BYTES), **aggregates
    )
    return SizedDataFrame(
        materialized_df, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_no_pushdown(
    rows: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column, preventing downstream filters from re-evaluating it.

    Predicate pushdown through a projection inlines the projected expression into the filter.
    Spark cannot do that through a generator, so the expression is evaluated once per row.
    """
    return rows.withColumn(output_col, explode(array(expr)))


def with_udf_argument(rows: DataFrame, output_col: str, source_col: str) -> DataFrame:
    """Copy a column for a Python UDF, which Spark can fail to plan if its argument has array lambdas inlined.

    A column with ``PYTHON_RESULT_KEY`` in its metadata is inlined, so that both UDFs run in one Python worker
    and the intermediate result is never serialized to Spark rows.
    """
    if rows.select(source_col).schema[0].metadata.get(PYTHON_RESULT_KEY):
        return rows.withColumn(output_col, col(source_col))
    return with_column_no_pushdown(rows, output_col, col(source_col))


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
