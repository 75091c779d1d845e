"""Test harness for streaming jobs, with incremental input and failure injection."""

import os
import random
import time
from collections.abc import Callable
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tagtide.sources.folders import Folder
from tagtide.sources.schemas import TABLE_SCHEMAS
from tests.support import make_arrow_table, write_tables

_INJECTED_FAILURE_MESSAGE = "a failure made up for the test"


def fail_before_write(table: str):
    """Return a patch that fails a job just before it writes to the given table."""
    write_once = Folder.write_once

    def fail_or_write(folder: Folder, name: str, write: Callable) -> bool:
        if folder.path.endswith(f"/{table}"):
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        return write_once(folder, name, write)

    return mock.patch.object(Folder, "write_once", fail_or_write)


def fail_before_commit():
    """Return a patch that fails a job after it processes a micro-batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(
        writer: DataStreamWriter, process: Callable
    ) -> DataStreamWriter:
        def process_and_fail(df: DataFrame, batch_id: int) -> None:
            process(df, batch_id)
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

        return original_foreach_batch(writer, process_and_fail)

    return mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch)


class Arrivals:
    """Manages a job's work directory and a data directory whose streaming tables grow one file at a time."""

    def __init__(
        self, spark: SparkSession, tables: dict[str, list[dict]], base_dir: Path
    ):
        self._spark, self._tables = spark, tables
        self._clock = count(int(time.time()) - 1000)
        self.data_dir = str(base_dir / "data")
        self.work_dir = str(base_dir / "work")

    def expect(self, *table_names: str) -> None:
        """Create an empty source directory for each named table, and write all other tables in full."""
        write_tables(Path(self.data_dir), **(self._tables | dict.fromkeys(table_names)))
        for name in table_names:
            Path(self.data_dir, f"{name}.parquet").mkdir()

    def add(self, name: str, rows: list[dict], days_ago: int = 0) -> None:
        mtime = next(self._clock) - days_ago * 86_400
        path = Path(self.data_dir, f"{name}.parquet", f"{mtime}.parquet")
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[name]), path)
        os.utime(path, (mtime, mtime))

    def resume(self, job: Callable, **options: object) -> DataFrame:
        return job(self._spark, self.data_dir, self.work_dir, **options)

    def run(
        self,
        job: Callable,
        *table_names: str,
        shuffled: bool = False,
        stop_before: str | None = None,
        **options: object,
    ) -> DataFrame:
        """Run the job on the first half of each named table, inject a failure on the second half, then restart it."""
        self.expect(*table_names)
        second_halves = {}
        for name in table_names:
            rows = sorted(
                self._tables[name],
                key=lambda row: row.get("polled_at") or row["sent_at"],
            )
            if shuffled:
                random.Random(1).shuffle(rows)
            self.add(name, rows[: len(rows) // 2])
            second_halves[name] = rows[len(rows) // 2 :]
        self.resume(job, **options)
        for name, rows in second_halves.items():
            self.add(name, rows)
        failure_patch = (
            fail_before_write(stop_before) if stop_before else fail_before_commit()
        )
        with failure_patch, pytest.raises(
            (StreamingQueryException, RuntimeError), match=_INJECTED_FAILURE_MESSAGE
        ):
            self.resume(job, **options)
        return self.resume(job, **options)

    def stored(self, table: str) -> DataFrame:
        """Read one of the job's append tables as plain Parquet."""
        return self._spark.read.parquet(f"{self.work_dir}/{table}").drop(
            "batch", "part"
        )
