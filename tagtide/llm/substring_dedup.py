"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a word window is the smallest hash among its n-grams. Identical windows have the same
minimiser, so they are shuffled to the same bucket. Consecutive windows usually share a minimiser and
are sent as one string, a super-k-mer, so each word is shuffled about three times rather than once per
window. Each bucket sorts its windows and compares their text, so hash collisions cannot affect results.
See Deorowicz et al., "KMC 2: fast and resource-frugal k-mer counting" (2015).

Two techniques limit the skew caused by very frequent passages. Identical strings are deduplicated
map-side, so only the first occurrence's text is shuffled. Frequent n-grams also rank last as
minimisers, so windows that only partly overlap such a passage are bucketed by their other n-grams.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    get,
    lit,
    sort_array,
)

from tagtide.llm.corpus import Corpus, total_text_bytes
from tagtide.llm.parcels import (
    bucket_count,
    merge_incrementally,
    find_heavy_hitters,
    shuffle_records,
)
from tagtide.llm.ragged import coverage_mask, to_list_array, sizes_to_offsets, run_ranks
from tagtide.llm.words import Words, apply_in_chunks, mix

_MINIMISER_WORDS = 4
_MOST_WINDOWS_PER_STRING = 64
_BUCKET_TEXT_BYTES = 4 * 1024 * 1024

# The word range ``[start, stop)`` of a document. A null ``words`` marks a known duplicate.
_SPAN_SCHEMA = pa.schema(
    [
        ("key", pa.int64()),
        ("start", pa.int32()),
        ("stop", pa.int32()),
        ("words", pa.binary()),
    ]
)
_RESULT_TYPES = {
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": "array<struct<start int, stop int>>",
    "kept_text": "string",
}


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered by
    document, then by start position, so only one of a set of duplicate rows keeps its words. Windows
    are matched against the original input, and texts shorter than one window keep all their words.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word indices, ``stop`` exclusive) and
    ``kept_text``, the remaining words joined by spaces.
    """
    corpus = Corpus(docs)
    ngram_size = min(_MINIMISER_WORDS, window)
    n_buckets = bucket_count(
        docs.sparkSession, total_text_bytes(corpus.texts), _BUCKET_TEXT_BYTES
    )
    heavy_hitters = find_heavy_hitters(
        corpus.texts, lambda chunk: _hash_ngrams(Words(chunk["text"]), ngram_size)
    )

    def partition_spans(chunk: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
        spans = _mark_duplicate_spans(
            _super_kmers(chunk, window, ngram_size, heavy_hitters.value.index)
        )
        is_unresolved = spans["words"].is_valid().to_numpy()
        shuffle_keys = np.where(
            is_unresolved,
            spans["minimiser"].to_numpy(),
            spans["key"].to_numpy().view(np.uint64),
        )
        return spans.select(_SPAN_SCHEMA.names), mix(shuffle_keys) % n_buckets

    duplicates = shuffle_records(
        corpus.texts,
        n_buckets,
        _SPAN_SCHEMA,
        partition_spans,
        lambda _, batches: _find_duplicate_spans(
            merge_incrementally(batches, _mark_duplicate_spans), window
        ),
        "key bigint, start int, stop int",
    )

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def remove_spans_udf(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        return apply_in_chunks(_remove_spans, texts, starts, stops)

    def build_result_columns(doc_spans: Column) -> dict[str, Column]:
        result = remove_spans_udf("text", doc_spans["starts"], doc_spans["stops"])
        return {name: result[name] for name in _RESULT_TYPES}

    return corpus.attach(_merge_spans(duplicates), build_result_columns)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return ``key, starts, stops`` for each document."""
    endpoints = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "stop")
    )

    def is_gap_before(index: Column) -> Column:
        return coalesce(get("start", index) > get("stop", index - 1), lit(True))

    starts = F.filter("start", lambda _, index: is_gap_before(index)).alias("starts")
    stops = F.filter("stop", lambda _, index: is_gap_before(index + 1)).alias("stops")
    return spans.groupBy("key").agg(*endpoints).select("key", starts, stops)


def _hash_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    return words.hash_runs(np.arange(max(len(words) - ngram_size + 1, 0)), ngram_size)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _super_kmers(
    chunk: pa.RecordBatch, window: int, ngram_size: int, heavy_hitters: pd.Index
) -> pa.Table:
    """Group consecutive windows that share a minimiser into spans with a ``minimiser`` column."""
    words = Words(chunk["text"])
    ngram_hashes = _hash_ngrams(words, ngram_size)
    ranks = (ngram_hashes >> 1) | (
        (heavy_hitters.get_indexer(ngram_hashes) >= 0).astype(np.uint64) << 63
    )
    window_starts = np.flatnonzero(words.left >= window)
    minimisers = _sliding_minimum(ranks, window - ngram_size + 1)[window_starts]
    is_span_start = (run_ranks(minimisers) % _MOST_WINDOWS_PER_STRING == 0) | (
        words.position[window_starts] == 0
    )
    span_starts = window_starts[is_span_start]
    sizes = (
        np.diff(np.flatnonzero(is_span_start), append=len(window_starts)) + window - 1
    )
    starts = words.position[span_starts]
    columns = [
        chunk["key"].take(words.owner[span_starts]),
        starts,
        starts + sizes,
        words.join_runs(span_starts, sizes),
    ]
    return pa.table(columns, _SPAN_SCHEMA.names).append_column(
        "minimiser", pa.array(minimisers[is_span_start])
    )


def _mark_duplicate_spans(spans: pa.Table) -> pa.Table:
    """Sort spans by text and position, and set ``words`` to null on all but the first occurrence."""
    if not len(spans):
        return spans
    ordered = spans.sort_by([(name, "ascending") for name in ("words", "key", "start")])
    words = ordered["words"].combine_chunks()
    is_duplicate = pa.concat_arrays(
        [pa.array([False]), pc.equal(words[1:], words[:-1])]
    )
    return ordered.set_column(
        _SPAN_SCHEMA.names.index("words"),
        "words",
        pc.if_else(is_duplicate, None, words),
    )


def _find_duplicate_spans(spans: pa.Table, window: int) -> pa.Table:
    """Return a bucket's already marked duplicate spans, plus the duplicate windows in its remaining spans."""
    unresolved = spans.filter(spans["words"].is_valid())
    words = Words(unresolved["words"].combine_chunks())
    window_starts = np.flatnonzero(words.left >= window)
    hashes = words.hash_runs(window_starts, window)
    # A window with a unique hash cannot be a duplicate, so only the others are materialized and sorted.
    ordered = np.sort(hashes)
    window_starts = window_starts[
        pd.Index(hashes).isin(ordered[1:][ordered[1:] == ordered[:-1]])
    ]
    span_indices = words.owner[window_starts]
    starts = (
        unresolved["start"].to_numpy()[span_indices] + words.position[window_starts]
    )
    windows = [
        unresolved["key"].take(span_indices),
        starts,
        starts + window,
        words.join_runs(window_starts, window),
    ]
    resolved = pa.concat_tables(
        [spans, _mark_duplicate_spans(pa.table(windows, schema=_SPAN_SCHEMA))]
    )
    return resolved.drop_columns("words").filter(resolved["words"].is_null())


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, stops: pa.ListArray
) -> pa.StructArray:
    words = Words(texts)
    offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(starts).fill_null(0).to_numpy()
    )
    is_removed = coverage_mask(
        starts.flatten().to_numpy() + offsets,
        stops.flatten().to_numpy() + offsets,
        len(words),
    )

    kept_bytes = np.frombuffer(words.data, np.uint8)[
        np.repeat(~is_removed, words.lengths + 1)
    ]
    kept_offsets = sizes_to_offsets((words.lengths + 1) * ~is_removed)[
        words.bounds
    ].astype(np.int32)
    kept_text = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)
    )

    first = np.flatnonzero(
        is_removed & (~np.roll(is_removed, 1) | (words.position == 0))
    )
    last = np.flatnonzero(is_removed & (~np.roll(is_removed, -1) | (words.left == 1)))
    bounds = map(
        partial(pa.array, type=pa.int32()),
        (words.position[first], words.position[last] + 1),
    )
    spans = to_list_array(
        words.owner[first],
        pa.StructArray.from_arrays(list(bounds), ["start", "stop"]),
        len(texts),
    )
    columns = [
        words.counts,
        words.total(is_removed).astype(np.int64),
        spans,
        pc.ascii_rtrim(kept_text, " "),
    ]
    return pa.StructArray.from_arrays(columns, list(_RESULT_TYPES))
