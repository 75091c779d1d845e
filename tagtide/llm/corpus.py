"""A document table with a unique integer key per row, used to join results back to the documents."""

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    md5,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tagtide.operators.ordering import number_rows
from tagtide.staging import materialize_with_size


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))}"


def document_order(doc_id: Column, text: Column) -> list[Column]:
    """Return the document sort keys: id ascending with nulls last, then the MD5 of the text to break ties."""
    return [doc_id.asc_nulls_last(), md5(coalesce(text, lit("")))]


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per row."""
    return df.agg(zeroifnull(F.sum(octet_length("text"))) + count("*")).first()[0]


class Corpus:
    """Documents with a unique ``bigint`` key that increases in document order.

    Unique integer ids are used as keys directly. Otherwise, surrogate keys are assigned once and the
    rows are materialized to shared storage, so that keys stay stable after an executor is lost.
    """

    def __init__(self, docs: DataFrame):
        self._key = temp_column_name()
        has_integer_ids = isinstance(
            docs.select("doc_id").schema[0].dataType, IntegralType
        )
        if (
            has_integer_ids
            and docs.agg(count("*") == count_distinct("doc_id")).first()[0]
        ):
            self._rows = docs.withColumn(self._key, col("doc_id").cast("bigint"))
        else:
            order_by = document_order(col("row.doc_id"), col("row.text"))
            numbered = number_rows(
                docs.select(struct("*").alias("row")), order_by, self._key
            )
            self._rows = numbered.select("row.*", self._key)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``key`` and the given columns."""
        return self._rows.select(col(self._key).alias("key"), *columns)

    @cached_property
    def texts(self) -> DataFrame:
        """The ``key, text`` columns, with null texts replaced by empty strings."""
        return self.select(coalesce("text", lit("")).alias("text"))

    @property
    def keyed_texts(self) -> DataFrame:
        """:attr:`texts` with a ``doc_id`` column set to the key."""
        return self.texts.withColumn("doc_id", col("key"))

    def attach(
        self,
        results: DataFrame,
        derive_columns: Callable[[Column], dict[str, Column]] | None = None,
    ) -> DataFrame:
        """Left join the documents to ``results``, which must have at most one row per ``key``.

        If given, ``derive_columns`` maps a document's result struct (null if unmatched) to the columns to add instead.
        """
        result_cols = results.drop("key").columns
        struct_col = temp_column_name()
        result_structs = results.select(
            col("key").alias(self._key), struct(*result_cols).alias(struct_col)
        )
        new_cols = (
            derive_columns(col(struct_col))
            if derive_columns
            else {name: col(struct_col)[name] for name in result_cols}
        )
        return (
            join_one_to_one(self._rows, result_structs, self._key, "left")
            .withColumns(new_cols)
            .drop(self._key, struct_col)
        )

    def without(self, excluded: DataFrame) -> DataFrame:
        """Return the documents whose ``key`` is not in ``excluded``."""
        keys = excluded.select(col("key").alias(self._key))
        return join_one_to_one(self._rows, keys, self._key, "left_anti").drop(self._key)


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that is unique on both sides. Materialize ``right`` and broadcast it if it is small enough."""
    materialized = materialize_with_size(right)
    return left.join(
        (
            broadcast(materialized.rows)
            if materialized.fits_broadcast
            else materialized.rows
        ),
        key,
        how,
    )
