"""Message topics backed by Kafka or a directory. Both return rows of ``msg_id, sent_at, payload``."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from tagtide.sources import schemas
from tagtide.sources.folders import Folder
from tagtide.sources.stores import AppendTable

FILES_PER_BATCH = 10_000
MESSAGES_PER_BATCH = 100_000_000

_KAFKA_SCHEME = "kafka://"
_KAFKA_OFFSET_BITS = 48
_SPARK_ROW_BITS = 33
_PARTITION_BITS = 22


class Topic(Protocol):
    def publish(self, payloads: DataFrame, batch_id: int | None = None) -> None:
        """Append one message per ``payload``. ``batch_id`` identifies a write that may be retried."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream the messages in bounded micro-batches, starting from the earliest."""


def open_topic(
    spark: SparkSession, address: str, files_per_batch: int = FILES_PER_BATCH
) -> Topic:
    """Open the Kafka topic at ``kafka://host:port[,host:port]/name``, or a directory-backed topic at any other path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(Folder(spark, address), files_per_batch)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"{address} does not name both the servers and a topic")
    return KafkaTopic(spark, servers, name, MESSAGES_PER_BATCH)


def _row_id_in_batch() -> Column:
    """Return a row ID that is unique within the batch, with the partition ID in the low bits.

    Spark's built-in ID puts it in the high bits, so a batch with many partitions would consume a large ID range.
    """
    row_index = monotonically_increasing_id() % 2**_SPARK_ROW_BITS
    return shiftleft(row_index, _PARTITION_BITS) + spark_partition_id()


class FolderTopic:
    """A topic backed by Parquet files. Republishing a batch ID is a no-op."""

    def __init__(self, folder: Folder, files_per_batch: int = FILES_PER_BATCH):
        self._messages = AppendTable(folder, schemas.MESSAGE_SCHEMA)
        self._files_per_batch = files_per_batch
        self._last_id: int | None = None

    def batches(self) -> list[int]:
        """Return the IDs of the batches published so far."""
        return self._messages.batches()

    def publish(self, payloads: DataFrame, batch_id: int | None = None) -> None:
        published_batches = self.batches()
        if batch_id in published_batches:
            return
        if self._last_id is None:
            self._last_id = (
                (self.read().agg(F.max("msg_id")).first()[0] or 0)
                if published_batches
                else 0
            )
        messages = payloads.withColumns(
            {
                "msg_id": _row_id_in_batch() + self._last_id + 1,
                "sent_at": current_timestamp(),
            }
        )
        observation = Observation()
        self._messages.append(
            messages.observe(observation, F.max("msg_id").alias("last_id")), batch_id
        )
        self._last_id = observation.get["last_id"] or self._last_id

    def read(self) -> DataFrame:
        return self._messages.read()

    def stream(self) -> DataFrame:
        return self._messages.stream(self._files_per_batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector.

    Spark's Kafka sink provides at-least-once delivery, so a batch retried after a restart is sent again.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int | None = None

    def publish(self, payloads: DataFrame, batch_id: int | None = None) -> None:
        writer = payloads.select(col("payload").alias("value")).write.format("kafka")
        writer.options(
            **{"kafka.bootstrap.servers": self.servers, "topic": self.name}
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset. Each reader tracks offsets in its own checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving ``msg_id`` from the partition and offset."""
    msg_id = shiftleft(col("partition").cast("bigint"), _KAFKA_OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        msg_id.alias("msg_id"),
        col("timestamp").alias("sent_at"),
        col("value").alias("payload"),
    )
