"""Shared fixtures for the Spark session and test datasets."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tagtide.session import BROADCAST_BYTES_KEY, create_local_session
from tagtide.sources.schemas import TABLE_SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_dataset_dir, settings, read_table_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_local_session(cores=4, partitions=4)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _write_tables_with_edge_cases(scale: str, output_dir: Path) -> str:
    source_dir = get_dataset_dir(scale)
    return write_tables(
        output_dir,
        **{
            name: read_table_rows(source_dir, name) + EDGE_CASE_ROWS[name]
            for name in TABLE_SCHEMAS
        }
    )


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory) -> str:
    """Path to the smallest dataset, with edge-case rows appended."""
    return _write_tables_with_edge_cases("sf0.001", tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def rows(sample) -> dict[str, list[dict]]:
    """The ``sample`` tables as lists of dicts."""
    return {name: read_table_rows(sample, name) for name in TABLE_SCHEMAS}


@pytest.fixture(scope="session")
def large_sample(spark, tmp_path_factory) -> str:
    """Path to a dataset ten times the size of ``sample``, large enough to train models and saturate sketches."""
    return _write_tables_with_edge_cases(
        "sf0.01", tmp_path_factory.mktemp("large_sample")
    )


@pytest.fixture(scope="session")
def large_rows(large_sample) -> dict[str, list[dict]]:
    return {name: read_table_rows(large_sample, name) for name in TABLE_SCHEMAS}


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with settings(
        spark, {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    """Run a test once with broadcast joins enabled and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
