"""Input tables, stored under a common directory as one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.sources import schemas
from tagtide.sources.files import create_file_stream_reader
from tagtide.sources.folders import Folder
from tagtide.staging import spread


@dataclass(frozen=True)
class TableReader:
    """Reads ``<folder>/<name>.parquet`` with the schema declared for that table.

    Timezone-naive columns are declared as ``timestamp``, so they are read as UTC in any session.
    """

    spark: SparkSession
    folder: str

    def _location(self, name: str) -> Folder:
        return Folder(self.spark, self.folder) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table without repartitioning."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self._location(name).path
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if self._location(name).exists():
            return self.read(name)
        return self.spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])

    def spread(self, name: str) -> DataFrame:
        """Read the table, repartitioning small inputs across all cores for jobs with expensive per-row work."""
        return spread(self.read(name))

    def documents(self) -> DataFrame:
        """Read the posts with non-null text, including duplicates."""
        return self.spread("posts").filter(col("tweet").isNotNull())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream: existing files, oldest first, then new files as they arrive.

        Without ``files_per_batch``, each micro-batch reads all pending files.
        """
        reader = create_file_stream_reader(
            self.spark, schemas.TABLE_SCHEMAS[name], files_per_batch
        )
        # The file source requires a directory or glob pattern, so use a glob for a single-file table.
        is_file = self._location(name).is_file()
        return reader.parquet(self._location(f"{{{name}}}" if is_file else name).path)
