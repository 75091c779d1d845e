"""Helpers for reading tables without Spark and for comparing results as multisets of rows."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.sources.schemas import TABLE_SCHEMAS


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_dataset_dir(scale: str) -> str:
    """Return the test dataset directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_arrow_table(rows: list, schema_ddl: str) -> pa.Table:
    """Build an Arrow table with timezone-naive timestamps from tuples or dicts. Dicts may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl), timestamp_utc=False)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, rows: list, schema_ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def write_tables(data_dir: Path, **tables: list | None) -> str:
    """Write the input tables as Parquet. Omitted tables are written empty, and those set to ``None`` are skipped."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in TABLE_SCHEMAS.items():
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(
                make_arrow_table(rows, schema_ddl), data_dir / f"{name}.parquet"
            )
    return str(data_dir)


def _plain(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_plain, value))
    return value


def collect_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples, converting nested lists to tuples and timestamps to timezone-naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        _plain(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def evaluate(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate the expression with ``values`` as column ``x`` and return the results in input order."""
    result = make_df(spark, [(value,) for value in values], f"x {data_type}").select(
        expression.alias("y")
    )
    return result.toArrow()["y"].to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
