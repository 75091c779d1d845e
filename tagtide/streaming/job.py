"""Base class for streaming jobs: checkpointing, triggers and idempotent batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagtide.sources.folders import Folder


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output in one directory.

    Spark retries an interrupted micro-batch with the same batch ID. Jobs write only to tables
    and topics that skip committed IDs, and read their own state as it was before the batch,
    so each row takes effect exactly once. Each consumer of a stream needs its own directory.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Filters and column pruning applied here are pushed down to the source."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.foreachBatch(self.process)
        return writer.option("checkpointLocation", (self.folder / "checkpoint").path)

    def start(self, stream: DataFrame, trigger_seconds: float = 0) -> StreamingQuery:
        """Start a query that runs until stopped, triggering at most one micro-batch every ``trigger_seconds``."""
        return (
            self._writer(stream)
            .trigger(processingTime=f"{int(trigger_seconds * 1000)} milliseconds")
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
