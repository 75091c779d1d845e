"""Batched shuffle for very small records, such as single words.

The overhead of a Spark row exceeds the size of such a record. Each task therefore packs its records
for a bucket into one compressed Arrow batch (a "parcel"). Spark shuffles the parcels, and each bucket
is processed by a single task. The bucket count scales with the input, keeping bucket size constant.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tagtide.llm.ragged import run_offsets
from tagtide.llm.words import chunk_batches
from tagtide.session import get_shuffle_partitions

PARCELS = "bucket int, parcel binary"

Sender = Callable[[pa.RecordBatch], tuple[pa.Table, np.ndarray]]
Receiver = Callable[[int, Iterator[pa.RecordBatch]], pa.Table]

_MOST_TASKS_PER_PARTITION = 8
_SUMMARY_STEP = 128
_FEWEST_HEAVY_MARKS = 3
_MOST_HEAVY_VALUES = 2**20
_GATHER_BYTES = 32 * 1024 * 1024


def bucket_count(spark: SparkSession, n_bytes: int, bucket_bytes: int) -> int:
    """Return the bucket count needed for at most ``bucket_bytes`` of input each, and at least one per core."""
    return max(math.ceil(n_bytes / bucket_bytes), spark.sparkContext.defaultParallelism)


def pack_parcels(records: pa.Table, buckets: np.ndarray, schema: pa.Schema) -> pa.Table:
    """Serialize and compress records into one ``PARCELS`` row per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    ordered = pa.record_batch(
        [column.combine_chunks() for column in records.cast(schema).take(order)],
        schema=schema,
    )
    bounds = run_offsets(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    parcels = [
        compress(ordered[start:stop].serialize())
        for start, stop in pairwise(bounds.tolist())
    ]
    return pa.table(
        {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int32),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def unpack_parcel(parcel: pa.BinaryScalar, schema: pa.Schema) -> pa.RecordBatch:
    """Decompress and deserialize a parcel into a record batch."""
    return pa.ipc.read_record_batch(
        pa.py_buffer(zstandard.decompress(parcel.as_py())), schema
    )


def deliver(
    parcels: DataFrame,
    n_buckets: int,
    schema: pa.Schema,
    reducer: Receiver,
    result_schema: str,
) -> DataFrame:
    """Shuffle parcels by bucket and apply ``reducer`` to each bucket's id and records."""

    def reduce_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = (
            decompress(parcel)
            for batch in batches
            for parcel in batch["parcel"].to_pylist()
        )
        records = (
            pa.ipc.read_record_batch(pa.py_buffer(payload), schema)
            for payload in payloads
        )
        yield from reducer(key[0].as_py(), records).to_batches()

    # Buckets are equally sized, so round-robin assignment balances tasks better than hash partitioning.
    n_tasks = min(
        n_buckets,
        _MOST_TASKS_PER_PARTITION * get_shuffle_partitions(parcels.sparkSession),
    )
    return (
        parcels.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, result_schema)
    )


def shuffle_records(
    texts: DataFrame,
    n_buckets: int,
    schema: pa.Schema,
    mapper: Sender,
    reducer: Receiver,
    result_schema: str,
) -> DataFrame:
    """Map each chunk of ``texts`` to records and bucket ids, then shuffle and reduce them with :func:`deliver`."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield from pack_parcels(*mapper(chunk), schema).to_batches()

    return deliver(
        texts.mapInArrow(pack_chunks, PARCELS),
        n_buckets,
        schema,
        reducer,
        result_schema,
    )


def merge_incrementally(
    batches: Iterator[pa.RecordBatch], merge: Callable[[pa.Table], pa.Table]
) -> pa.Table:
    """Apply ``merge`` to all records incrementally, so duplicates from many tasks do not accumulate in memory."""
    buffered, n_bytes, limit = [], 0, _GATHER_BYTES
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes > limit:
            merged = merge(pa.Table.from_batches(buffered).combine_chunks())
            buffered = merged.to_batches()
            n_bytes = merged.nbytes
            limit = max(limit, 2 * merged.nbytes)
    return merge(pa.Table.from_batches(buffered).combine_chunks())


def find_heavy_hitters(
    texts: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Broadcast:
    """Broadcast a Series of estimated counts for the hashes frequent enough to cause bucket skew.

    Counts are estimated by sampling every 128th sorted hash of each chunk. At most 2**20 hashes
    (16 MiB) are broadcast. They only affect how records are partitioned, never the results.
    """

    def sample_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            ordered = np.sort(hash_fn(chunk))
            yield pa.record_batch(
                {
                    "hash": ordered[len(ordered) % _SUMMARY_STEP :: _SUMMARY_STEP].view(
                        np.int64
                    )
                }
            )

    sample_counts = (
        texts.mapInArrow(sample_hashes, "hash bigint").groupBy("hash").count()
    )
    heavy_hitters = sample_counts.where(col("count") >= _FEWEST_HEAVY_MARKS).orderBy(
        desc("count"), "hash"
    )
    hashes, counts = (
        column.to_numpy()
        for column in heavy_hitters.limit(_MOST_HEAVY_VALUES).toArrow().columns
    )
    return texts.sparkSession.sparkContext.broadcast(
        pd.Series(counts * _SUMMARY_STEP, hashes.view(np.uint64))
    )
