"""Token ids stored in Arrow stream files that a trainer can memory-map for zero-copy access.

The documents' token ids are concatenated and packed into fixed-length sequences. A folder holds
``part-<shard>.arrows`` files, written in parallel by the executors, with one row per sequence:

* ``input_ids``: a fixed-size list of the smallest unsigned type that fits the vocabulary;
* ``attention_mask``: a fixed-size list, false on the padding in a file's last sequence;
* ``document_end``: a fixed-size list, true on each document's final EOS token (the id may also occur in texts);
* ``doc_ids``: the ids of the documents that end in the sequence.

The Parquet table ``manifest`` lists the files in order and is written last, so a folder without it is incomplete.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tagtide.llm.corpus import document_order, total_text_bytes
from tagtide.llm.encoders import TextEncoder, WordEncoder
from tagtide.llm.offsets import with_offset
from tagtide.llm.ragged import sizes_to_offsets
from tagtide.llm.sharing import load_tokenizer, broadcast_with_code
from tagtide.llm.words import chunk_batches
from tagtide.sources.folders import Folder

_MANIFEST_SCHEMA = (
    "shard bigint, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
)


def stored_order() -> list[Column]:
    """Return sort keys that order rows by input file name, then by position within the file."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files on a file system accessible to both Spark and Arrow."""

    folder: Folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        sequence_length: int = 2048,
        order: Sequence[Column] | None = None,
        by_word: bool = False,
        file_text_bytes: int = 32 * 1024 * 1024,
    ) -> "TokenFiles":
        """Tokenize each text, append ``eos_id`` and write the ids to this folder, which must be new or empty.

        Documents are sorted by id unless ``order`` gives other ascending sort keys. A null or empty
        text produces only the EOS token, and an empty table produces no token files. ``by_word`` uses
        a :class:`WordEncoder` to produce the same ids much faster, if the tokenizer supports it.
        """
        if self.folder.names():
            raise FileExistsError(f"{self.folder.path} is not empty")
        spark, uri = docs.sparkSession, self.folder.uri()
        encoder = broadcast_with_code(
            spark,
            (WordEncoder if by_word else TextEncoder)(
                load_tokenizer(tokenizer_path), eos_id
            ),
        )
        self.folder.create()

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoded = (
                (chunk["doc_id"], *encoder.value.encode(chunk["text"]))
                for chunk in chunk_batches(batches)
            )
            yield from _write_file(
                uri,
                TaskContext.get().partitionId(),
                _pack_sequences(encoded, sequence_length),
            )

        columns = [
            col("doc_id").cast("bigint"),
            "text",
            spark_partition_id().alias("origin"),
        ]
        if order is None:
            df = docs.select(*columns)
            sort_keys = document_order(col("doc_id"), col("text"))
        else:
            df = docs.select(*columns, struct(*order).alias("place"))
            sort_keys = ["place"]
        n_files = max(
            math.ceil(total_text_bytes(docs) / file_text_bytes),
            spark.sparkContext.defaultParallelism,
        )
        sorted_df = df.repartitionByRange(
            n_files, *sort_keys, "origin"
        ).sortWithinPartitions(*sort_keys)
        manifest_df = sorted_df.select("doc_id", "text").mapInArrow(
            write_shard, _MANIFEST_SCHEMA
        )
        manifest_df.write.parquet((self.folder / "manifest").path)
        return self

    def manifest(self) -> DataFrame:
        """Return one row per file, with the total token count of all preceding files as ``offset``."""
        shards = self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self.folder / "manifest").path
        )
        return with_offset(shards, "n_tokens", ["shard"])

    def map_documents(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Read the files in parallel and apply ``func`` to Arrow batches of :meth:`documents`."""
        uri = self.folder.uri()

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from map(
                    func,
                    _unpack_documents(
                        open_sequences(f"{uri}/{shard['file']}"), shard["offset"]
                    ),
                )

        shards = self.manifest()
        return shards.repartitionById(
            max(shards.count(), 1), col("shard").cast("int")
        ).mapInArrow(read, schema)

    def documents(self) -> DataFrame:
        """Read ``doc_id, start, input_ids`` from the files, where ``start`` is the document's global token offset."""
        return self.map_documents(
            lambda batch: batch, "doc_id bigint, start bigint, input_ids array<int>"
        )


def open_sequences(uri: str) -> pa.Table:
    """Read one file's sequences. Local files are memory-mapped, so ``table["input_ids"][i]`` is zero-copy."""
    file_system, path = _resolve(uri)
    is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return pa.ipc.open_stream(file).read_all()


def _resolve(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _pack_sequences(
    encoded: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], length: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of document ids, token ids and end-of-document flags into batches of fixed-length sequences."""

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, is_end: np.ndarray
    ) -> pa.RecordBatch:
        flat = {
            "input_ids": ids,
            "attention_mask": np.ones(len(ids), bool),
            "document_end": is_end,
        }
        padded = {
            name: np.pad(values, (0, -len(ids) % length))
            for name, values in flat.items()
        }
        columns = {
            name: pa.FixedSizeListArray.from_arrays(pa.array(values), length)
            for name, values in padded.items()
        }
        n_ends = padded["document_end"].reshape(-1, length).sum(axis=1)
        return pa.record_batch(
            columns
            | {"doc_ids": pa.ListArray.from_arrays(sizes_to_offsets(n_ends), doc_ids)}
        )

    remainder = None
    for doc_ids, ids, is_end in encoded:
        if remainder:
            doc_ids = pa.concat_arrays([remainder[0], doc_ids])
            ids, is_end = np.concatenate([remainder[1], ids]), np.concatenate(
                [remainder[2], is_end]
            )
        n_tokens = len(ids) - len(ids) % length
        n_documents = np.count_nonzero(is_end[:n_tokens])
        if n_tokens:
            yield build_batch(doc_ids[:n_documents], ids[:n_tokens], is_end[:n_tokens])
        remainder = (
            (doc_ids[n_documents:], ids[n_tokens:], is_end[n_tokens:])
            if n_tokens < len(ids)
            else None
        )
    if remainder:
        yield build_batch(*remainder)


def _write_file(
    uri: str, shard: int, batches: Iterator[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    """Write one shard and return its manifest row. With no batches, write nothing and return an empty list.

    Each task attempt writes its own temporary file and then renames it, so a shard is never partially written.
    """
    if (first_batch := next(batches, None)) is None:
        return []
    file_system, folder = _resolve(uri)
    entry = {
        "shard": shard,
        "file": f"part-{shard:07d}.arrows",
        "n_documents": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file, pa.ipc.new_stream(
        file, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_documents"] += batch["document_end"].values.true_count
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_sequences"] += len(batch)
    file_system.move(temp_path, f"{folder}/{entry['file']}")
    return [pa.RecordBatch.from_pylist([entry])]


def _unpack_documents(sequences: pa.Table, start: int) -> Iterator[pa.RecordBatch]:
    remainder = np.zeros(0, np.int32)
    for batch in sequences.to_batches():
        ids = np.concatenate(
            [remainder, batch["input_ids"].flatten().to_numpy().astype(np.int32)]
        )
        ends = (
            np.flatnonzero(
                batch["document_end"].flatten().to_numpy(zero_copy_only=False)
            )
            + len(remainder)
            + 1
        )
        offsets = np.concatenate([[0], ends])
        columns = [
            batch["doc_ids"].flatten(),
            start + offsets[:-1],
            pa.ListArray.from_arrays(offsets, ids),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "input_ids"])
        remainder = ids[offsets[-1] :]
        start = start + offsets[-1]
