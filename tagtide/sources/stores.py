"""Parquet tables with idempotent writes.

Spark retries interrupted micro-batches, and users rerun batch jobs. Both table types take a batch ID
with each write and skip IDs that are already committed. A write is committed by a single rename,
so a failure at any point leaves the table consistent. Each table supports one writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from tagtide.sources.files import create_file_stream_reader
from tagtide.sources.folders import Folder
from tagtide.staging import materialize_with_metrics

MAX_PARTITIONS = 256
_MIN_WRITES_TO_COMPACT = 8
_MAX_WRITES_TO_READ = 512


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in schema)
    )


class AppendTable:
    """An append-only table of numbered batches, each partitioned by the integer expression ``partition_by``.

    Choose ``partition_by`` so that a batch touches few partitions, such as the day: :meth:`append_new` then
    prunes the others. With ``sort_by``, a filter on that column skips most of every file.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        partition_by: Column | None = None,
        sort_by: str | None = None,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._part = (
            lit(0)
            if partition_by is None
            else pmod(partition_by, lit(MAX_PARTITIONS)).cast("int")
        )
        self._is_divided = partition_by is not None
        self._sort_by = sort_by

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch
            for batch in self.folder.numbered("batch")
            if before is None or batch < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append the rows under the given batch ID, unless it is already committed. Defaults to the next ID."""
        batch = self.next_batch() if batch is None else batch
        output_df = _cast_to_schema(df, self.schema).withColumn("part", self._part)
        if self._sort_by:
            output_df = output_df.sortWithinPartitions("part", self._sort_by)
        self.folder.write_once(
            f"batch={batch}", output_df.write.partitionBy("part").parquet
        )

    def append_new(
        self, df: DataFrame, key_cols: list[str], batch: int | None = None
    ) -> DataFrame:
        """Append and return the rows whose keys do not appear in an earlier batch. Keys must be non-null."""
        batch = self.next_batch() if batch is None else batch
        if self.batches(before=batch):
            existing_df = self.read_numbered().filter(col("batch") < batch)
            if self._is_divided:
                df, metrics = materialize_with_metrics(
                    df, parts=collect_set(self._part)
                )
                existing_df = existing_df.filter(
                    col("part").isin(list(metrics["parts"]))
                )
            df = df.join(existing_df.select(*key_cols), key_cols, "left_anti")
        self.append(df, batch)
        return self.read_batch(batch)

    def read_numbered(self, batches: list[int] | None = None) -> DataFrame:
        """Read all or the given batches, including the ``batch`` and ``part`` columns. A missing table reads as empty."""
        if batches is None:
            paths = [self.folder.path] if self.folder.exists() else []
        else:
            paths = [(self.folder / f"batch={batch}").path for batch in batches]
        schema = (
            StructType(list(self.schema)).add("batch", "long").add("part", "integer")
        )
        reader = self.folder.spark.read.schema(schema)
        return (
            reader.option("basePath", self.folder.path) if paths else reader
        ).parquet(*paths)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        df = self.read_numbered()
        return (df if before is None else df.filter(col("batch") < before)).select(
            *self.schema.names
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single committed batch."""
        return self.read_numbered([batch]).select(*self.schema.names)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream, starting from the beginning."""
        self.folder.create()
        reader = create_file_stream_reader(
            self.folder.spark, self.schema, files_per_batch
        )
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


class MergeTable:
    """A keyed, merge-on-read table.

    ``merge_fn`` reduces rows to one per key, for example by summing counts or keeping the latest. Each
    merge writes only its reduced changes as a delta, and reads merge the deltas. Once the later writes
    outgrow the oldest, all are compacted into a snapshot, so bytes written scale with the changes.
    """

    def __init__(
        self, folder: Folder, schema: str, merge_fn: Callable[[DataFrame], DataFrame]
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self._combine = merge_fn
        self._own_writes: set[Folder] = set()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches whose deltas are still stored, in ascending order."""
        return [
            batch
            for batch in self.folder.numbered("batch")
            if before is None or batch < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def merge(self, changes: DataFrame, batch: int | None = None) -> int:
        """Merge the changes under the given batch ID, unless it is already committed, and return the ID."""
        batch = self.next_batch() if batch is None else batch
        if batch < self.next_batch():
            return batch
        if self._is_due_for_snapshot():
            self._write(f"before={batch}", self.read())
        self._write(
            f"batch={batch}", self._combine(_cast_to_schema(changes, self.schema))
        )
        for folder in self._own_writes.intersection(self.superseded()):
            folder.delete()
            self._own_writes.remove(folder)
        return batch

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state before the latest batch. A missing table reads as empty.

        ``key_filter`` restricts the stored rows to the required keys before they are merged.
        """
        folders = self._needed(before)
        df = self.folder.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )
        df = key_filter(df) if key_filter else df
        return (self._combine(df) if len(folders) > 1 else df).select(
            *self.schema.names
        )

    def superseded(self) -> list[Folder]:
        """Return the directories superseded by a snapshot. All are safe to delete, but a run deletes only its own."""
        active_dirs = self._needed()
        all_dirs = (
            self.folder / f"{prefix}={n}"
            for prefix in ("before", "batch")
            for n in self.folder.numbered(prefix)
        )
        return [folder for folder in all_dirs if folder not in active_dirs]

    def _needed(self, before: int | None = None) -> list[Folder]:
        """Return the latest snapshot whose batch was committed, if any, and the deltas written after it."""
        batches = self.batches()
        snapshots = [
            n
            for n in self.folder.numbered("before")
            if n in batches and (before is None or n <= before)
        ][-1:]
        deltas = [
            n
            for n in batches
            if n >= max(snapshots, default=n) and (before is None or n < before)
        ]
        return [
            *(self.folder / f"before={n}" for n in snapshots),
            *(self.folder / f"batch={n}" for n in deltas),
        ]

    def _is_due_for_snapshot(self) -> bool:
        folders = self._needed()
        if not folders or len(folders) % _MIN_WRITES_TO_COMPACT:
            return False
        base_size, *delta_sizes = (folder.n_bytes() for folder in folders)
        return sum(delta_sizes) >= base_size or len(folders) >= _MAX_WRITES_TO_READ

    def _write(self, name: str, df: DataFrame) -> None:
        if self.folder.write_once(name, _cast_to_schema(df, self.schema).write.parquet):
            self._own_writes.add(self.folder / name)
