"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Each count is quantised to a level on a logarithmic scale, and its n-gram is inserted into the filter
once for every level up to that one. Probing successive levels until the first miss recovers the count,
using under two bytes per n-gram. The level is never underestimated and rarely overestimated. See Talbot
and Osborne, "Smoothed Bloom Filter Language Models" (2007).

The filter is sharded by hash. Each shard is sized for its entries, so the error rate does not grow
with the corpus and no n-gram is pruned. The model is broadcast if its measured size allows; otherwise
it stays distributed and lookups are shuffled to its shards. Both strategies give the same scores.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from tagtide.llm.corpus import Corpus, total_text_bytes
from tagtide.llm.parcels import (
    PARCELS,
    bucket_count,
    merge_incrementally,
    unpack_parcel,
    pack_parcels,
    shuffle_records,
)
from tagtide.llm.ragged import sizes_to_offsets, run_offsets
from tagtide.llm.words import Words, apply_in_chunks, combine_hashes, chunk_batches
from tagtide.sources.folders import Folder
from tagtide.staging import materialize, materialize_with_metrics

_SHARD_TEXT_BYTES = 8 * 1024 * 1024
_FETCH_BYTES = 16 * 1024 * 1024
# Each entry sets five bits in one 64-bit cell: one memory access per probe and about 1% false positives.
_BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5
# Each level's minimum count (spaced by a factor of about sqrt(2)) and its representative count.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(2 ** (np.arange(121) / 2)).astype(np.int64))
_LEVEL_COUNTS = np.concatenate(
    [[0], np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1.0))]
)

_END_OF_TEXT = 0x454E44
_SATURATED_COUNT = 255
_Counts = tuple[np.ndarray, np.ndarray, np.ndarray]
_COUNT_SCHEMA = pa.schema([("gram", pa.uint64()), ("count", pa.int64())])
_BLOCK_SCHEMA = pa.schema([("key", pa.int64()), ("text", pa.large_string())])
_SHARD_SCHEMA = "shard bigint, cells binary, tokens binary, counts binary, n_tokens bigint, n_distinct bigint"
_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
)


@dataclass(frozen=True)
class Smoothing:
    """Interpolation parameters; a context has weight ``most_trust * count / (count + half_count)``."""

    most_trust: float = 0.7
    half_count: float = 300.0


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored as Bloom filter shards with exact unigram counts, plus corpus totals.

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased and an end-of-text token
    appended. Tokens and n-grams are identified by a 63-bit hash.
    """

    shards: DataFrame
    order: int
    n_shards: int
    n_tokens: int
    n_distinct: int
    n_bytes: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 2) -> "LanguageModel":
        """Train a model by counting all n-grams of up to ``order`` tokens in all rows, including duplicates."""
        texts = docs.select("text")
        n_shards = bucket_count(
            docs.sparkSession, order * total_text_bytes(texts), _SHARD_TEXT_BYTES
        )

        def partition_counts(chunk: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
            ngrams, counts = np.unique(
                _hash_ngrams(chunk["text"], order)[0], return_counts=True
            )
            return pa.table([ngrams, counts], _COUNT_SCHEMA.names), _shard_of(
                ngrams, n_shards
            )

        shards, metrics = materialize_with_metrics(
            shuffle_records(
                texts,
                n_shards,
                _COUNT_SCHEMA,
                partition_counts,
                _build_shard,
                _SHARD_SCHEMA,
            ),
            n_tokens=F.sum("n_tokens"),
            n_distinct=F.sum("n_distinct"),
            n_bytes=F.sum(
                sum(octet_length(name) for name in ("cells", "tokens", "counts"))
            ),
        )
        return cls(
            shards,
            order,
            n_shards,
            **{name: total or 0 for name, total in metrics.items()},
        )

    def save(self, folder: Folder) -> None:
        """Save the model to a new folder."""
        self.shards.write.parquet((folder / "shards").path)
        folder.write_settings(
            {name: value for name, value in vars(self).items() if name != "shards"}
        )

    @classmethod
    def load(cls, folder: Folder) -> "LanguageModel":
        return cls(
            folder.spark.read.schema(_SHARD_SCHEMA).parquet((folder / "shards").path),
            **folder.read_settings(),
        )

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        broadcast_bytes: int = 192 * 1024 * 1024,
    ) -> DataFrame:
        """Add each text's ``score`` (its log10 probability under the model) and baseline statistics.

        ``base_score`` is the log10 probability under exact unigram counts with add-one smoothing.
        ``n_tokens`` counts the text's tokens and ``n_known`` those seen in training. An empty text
        has only the end-of-text token. A model trained on no rows scores every text 0.
        """
        scorer = _Scorer(self.order, self.n_tokens + self.n_distinct + 1, smoothing)
        if self.n_bytes > broadcast_bytes:
            corpus = Corpus(docs)
            return corpus.attach(
                _score_with_sharded_lookup(
                    corpus.texts, self.shards, self.n_shards, scorer
                )
            )
        rows = self.shards.coalesce(self.n_bytes // _FETCH_BYTES + 1).toLocalIterator()
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _concat_shards(rows, self.n_shards)
        )

        def score_chunk(texts: pa.Array) -> pa.StructArray:
            return scorer.score(
                texts, lambda ngrams: _lookup_ngrams(ngrams, *broadcast_model.value)
            )

        @arrow_udf(_SCORES_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(score_chunk, texts)

        scores = score_texts("text")
        return docs.withColumns({name: scores[name] for name in _SCORE_TYPES})


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the n-grams ending at each token (one row per n) and the text offsets.

    The lowest bit is set only for unigrams.
    """
    words = Words(texts, lower=True)
    offsets = sizes_to_offsets(words.counts + 1)
    ngrams = [np.insert(words.hashes, words.bounds[1:], _END_OF_TEXT) | 1]
    for context_length in range(1, order):
        contexts = np.roll(ngrams[-1], 1)
        contexts[offsets[:-1]] = context_length
        ngrams.append(combine_hashes(contexts, ngrams[0]) >> 1 << 1)
    return np.stack(ngrams), offsets


def _is_unigram(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & 1).astype(bool)


def _shard_of(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition n-grams by hash, which preserves sort order across shards."""
    return ((ngrams >> 32) * n_shards >> 32).astype(np.int64)


def _bloom_cells_and_masks(
    ngrams: np.ndarray, level: int, n_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask that mark each n-gram's count as reaching ``level``."""
    hashes = combine_hashes(ngrams, level)
    masks = np.zeros_like(hashes)
    for probe in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> 6 * probe) & 63)
    return (hashes >> 33).astype(np.int64) * n_cells >> 31, masks


def _build_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> pa.Table:
    def sum_counts(counts: pa.Table) -> pa.Table:
        return (
            counts.group_by("gram", use_threads=False)
            .aggregate([("count", "sum")])
            .rename_columns(_COUNT_SCHEMA.names)
        )

    ngrams, counts = (
        column.to_numpy() for column in merge_incrementally(batches, sum_counts).columns
    )
    unigram_idx = np.flatnonzero(_is_unigram(ngrams))
    unigram_idx = unigram_idx[np.argsort(ngrams[unigram_idx])]
    unigram_fields = {
        "tokens": ngrams[unigram_idx].tobytes(),
        "counts": counts[unigram_idx].tobytes(),
    }
    totals = {"n_tokens": counts[unigram_idx].sum(), "n_distinct": len(unigram_idx)}

    levels = np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")
    cells = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max() + 1):
        np.bitwise_or.at(cells, *_bloom_cells_and_masks(ngrams, level, len(cells)))
        ngrams = ngrams[levels > level]
        levels = levels[levels > level]
    return pa.Table.from_pylist(
        [{"shard": shard, "cells": cells.tobytes(), **unigram_fields, **totals}]
    )


def _concat_shards(rows: Iterable, n_shards: int) -> tuple:
    """Concatenate shards into the arguments of :func:`_lookup_ngrams`. A missing shard maps to an empty cell."""
    cells = bytearray(8)
    cell_offsets = np.zeros(n_shards, np.int64)
    n_cells = np.ones(n_shards, np.int64)
    # Append the maximum hash with a zero count as a sentinel, so binary searches stay in bounds.
    tokens = [b""] * n_shards + [b"\xff" * 8]
    counts = [b""] * n_shards + [bytes(8)]
    for row in rows:
        shard = row["shard"]
        cell_offsets[shard], n_cells[shard] = len(cells) // 8, len(row["cells"]) // 8
        cells += row["cells"]
        tokens[shard], counts[shard] = row["tokens"], row["counts"]
    counts = _compress_counts(np.frombuffer(b"".join(counts), np.uint64))
    return (
        cell_offsets,
        n_cells,
        np.frombuffer(cells, np.uint64),
        np.frombuffer(b"".join(tokens), np.uint64),
        counts,
    )


def _compress_counts(counts: np.ndarray) -> _Counts:
    """Store each count in one byte, as nearly all tokens are rare; saturated counts go in an overflow array."""
    overflow_idx = np.flatnonzero(counts >= _SATURATED_COUNT)
    byte_counts = counts.astype(np.uint8)
    byte_counts[overflow_idx] = _SATURATED_COUNT
    return byte_counts, overflow_idx, counts[overflow_idx]


def _counts_at(counts: _Counts, indices: np.ndarray) -> np.ndarray:
    byte_counts, overflow_idx, overflow_counts = counts
    result = byte_counts[indices].astype(np.uint64)
    is_saturated = result == _SATURATED_COUNT
    result[is_saturated] = overflow_counts[
        np.searchsorted(overflow_idx, indices[is_saturated])
    ]
    return result


def _lookup_ngrams(
    ngrams: np.ndarray,
    cell_offsets: np.ndarray,
    n_cells: np.ndarray,
    cells: np.ndarray,
    tokens: np.ndarray,
    counts: _Counts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter level of each n-gram and the exact count of each unigram."""
    shard = _shard_of(ngrams, len(n_cells))
    levels = np.zeros(len(ngrams), np.uint8)
    active_idx = np.arange(len(ngrams))
    for level in range(1, len(_LEVEL_COUNTS)):
        cell_idx, masks = _bloom_cells_and_masks(
            ngrams[active_idx], level, n_cells[shard[active_idx]]
        )
        active_idx = active_idx[
            cells[cell_offsets[shard[active_idx]] + cell_idx] & masks == masks
        ]
        if not len(active_idx):
            break
        levels[active_idx] = level
    unigrams = ngrams[_is_unigram(ngrams)]
    token_idx = np.searchsorted(tokens, unigrams)
    return levels, np.where(
        tokens[token_idx] == unigrams, _counts_at(counts, token_idx), 0
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    add_one_total: int
    smoothing: Smoothing

    def score(
        self, texts: pa.Array, lookup_fn: Callable[[np.ndarray], tuple]
    ) -> pa.StructArray:
        """Score texts. ``lookup_fn`` takes their sorted distinct n-grams and behaves like :func:`_lookup_ngrams`."""
        ngrams, offsets = _hash_ngrams(texts, self.order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        levels, token_counts = lookup_fn(unique_ngrams)
        exact_counts = np.zeros(len(unique_ngrams))
        exact_counts[_is_unigram(unique_ngrams)] = token_counts
        exact_counts = exact_counts[inverse[0]]
        estimates = _LEVEL_COUNTS[levels][inverse]

        counts = estimates[0]
        probabilities = np.minimum((counts + 1) / self.add_one_total, 1)
        for higher_order_counts in estimates[1:]:
            context_counts = np.roll(counts, 1)
            # The start-of-text context occurs as often as the end-of-text token, so reuse that count.
            context_counts[offsets[:-1]] = estimates[0][-1]
            # An n-gram cannot be more frequent than its prefix or suffix; capping removes many filter overestimates.
            counts = np.minimum(higher_order_counts, np.minimum(context_counts, counts))
            weight = self.smoothing.most_trust / (
                context_counts + self.smoothing.half_count
            )
            probabilities = (
                weight * counts + (1 - weight * context_counts) * probabilities
            )

        per_token = [
            (exact_counts > 0).astype(np.int64),
            np.log10((exact_counts + 1) / self.add_one_total),
            np.log10(probabilities),
        ]
        sums = [np.add.reduceat(values, offsets[:-1]) for values in per_token]
        return pa.StructArray.from_arrays([np.diff(offsets), *sums], list(_SCORE_TYPES))


def _delta_encode(ngrams: np.ndarray) -> bytes:
    """Delta-encode sorted hashes and transpose their bytes so that the zeros compress well in a shuffle."""
    return (
        np.diff(ngrams, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _delta_decode(deltas: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(deltas, np.uint8).reshape(8, -1).T.copy().view(np.uint64)
    )


def _score_with_sharded_lookup(
    texts: DataFrame, shards: DataFrame, n_shards: int, scorer: _Scorer
) -> DataFrame:
    """Score texts in blocks, batching each block's distinct n-grams into one lookup request per shard."""

    def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield from pack_parcels(
                pa.table(chunk), np.zeros(len(chunk), np.int64), _BLOCK_SCHEMA
            ).to_batches()

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, parcel in zip(batch["block"], batch["parcel"]):
                ngrams = np.sort(
                    _hash_ngrams(
                        unpack_parcel(parcel, _BLOCK_SCHEMA)["text"], scorer.order
                    )[0],
                    axis=None,
                )
                ngrams = ngrams[run_offsets(ngrams)[:-1]]
                shard = _shard_of(ngrams, n_shards)
                starts = run_offsets(shard)[:-1]
                encoded_ngrams = [
                    _delta_encode(part) for part in np.split(ngrams, starts[1:])
                ]
                yield pa.record_batch(
                    {
                        "shard": shard[starts],
                        "block": pa.repeat(block, len(starts)),
                        "grams": encoded_ngrams,
                    }
                )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        empty_shard = _concat_shards([], 1)
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["block"] is None:
                    shard_cache = {
                        row["shard"]: _concat_shards([row | {"shard": 0}], 1)
                    }
                    continue
                levels, counts = _lookup_ngrams(
                    _delta_decode(row["grams"]),
                    *shard_cache.get(row["shard"], empty_shard),
                )
                responses.append(
                    (row["block"], row["shard"], levels.tobytes(), counts.tobytes())
                )
            if responses:
                yield pa.record_batch(
                    list(map(list, zip(*responses))),
                    ["block", "shard", "levels", "counts"],
                )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel, block_responses in zip(batch["parcel"], batch["parts"]):
                chunk = unpack_parcel(parcel, _BLOCK_SCHEMA)
                levels, counts = (
                    b"".join(block_responses.values.field(name).to_pylist())
                    for name in ("levels", "counts")
                )
                lookup_result = np.frombuffer(levels, np.uint8), np.frombuffer(
                    counts, np.uint64
                )
                scores = scorer.score(
                    chunk["text"], lambda _, lookup_result=lookup_result: lookup_result
                )
                yield pa.record_batch(
                    [chunk["key"], *scores.flatten()], ["key", *_SCORE_TYPES]
                )

    blocks = texts.mapInArrow(make_blocks, PARCELS).select("parcel")
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    requests = blocks.mapInArrow(
        build_requests, "shard bigint, block bigint, grams binary"
    )
    shards_and_requests = shards.unionByName(
        requests, allowMissingColumns=True
    ).repartition("shard")
    responses = shards_and_requests.sortWithinPartitions(
        "shard", asc_nulls_first("block")
    ).mapInArrow(
        process_requests, "block bigint, shard bigint, levels binary, counts binary"
    )
    sorted_responses = sort_array(collect_list(struct("shard", "levels", "counts")))
    responses_by_block = responses.groupBy("block").agg(sorted_responses.alias("parts"))
    return blocks.join(responses_by_block, "block").mapInArrow(
        score_blocks, f"key bigint, {_SCORES_SCHEMA}"
    )
