"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. Any
text span that meets the containment threshold must include one of the first few shingles (the prefix),
so only those are joined to the corpus. Each match gives a candidate position for the window, which is
checked against the document bounds and then verified word by word. See Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008).

A small benchmark is indexed in memory and broadcast. For a larger one, the windows, shingle counts and
prefixes are DataFrames, joined to the corpus in a number of passes independent of the benchmark size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    size,
    sort_array,
    zeroifnull,
)

from tagtide.llm.corpus import Corpus, join_one_to_one
from tagtide.llm.ragged import (
    coverage_mask,
    chunk_slices,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from tagtide.llm.sharing import broadcast_with_code
from tagtide.llm.words import NOT_ALPHANUMERIC, Words, apply_in_chunks, chunk_batches
from tagtide.operators.joins import apply_bloom_filter, lookup_join
from tagtide.staging import (
    materialize,
    materialize_with_metrics,
    materialize_with_size,
    spread,
)

_CANDIDATES_PER_BATCH = 100_000
_HITS_SCHEMA = (
    "key bigint, n_words bigint, hit_words array<int>, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    shingle_words: int = 3,
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Flag the words in each document that match a window of a ``benchmark`` item (``item_id, text``).

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. A window
    is ``window`` consecutive words; a shorter item forms a single window, and an item with no words has
    none. A window matches where at least a ``containment`` fraction of its shingles appear at the same
    relative positions, so the default requires an exact match. Items with the same id are reported
    once. Items with a null id flag words but are omitted from ``item_ids``. A benchmark of up to
    ``block_bytes`` is indexed in memory.

    Adds ``n_words``, ``hit_words`` (zero-based word indices), ``item_ids`` (sorted strings) and ``contaminated``.
    """
    if not 0 < containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    corpus = Corpus(docs)
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where(col("text").isNotNull())
        .distinct()
    )
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id")) + 1
    items, metrics = materialize_with_metrics(
        items, n_bytes=zeroifnull(F.sum(item_bytes))
    )
    if metrics["n_bytes"] <= block_bytes:
        hits = materialize(
            _find_hits(
                corpus.texts,
                _Windows(items.toArrow(), window, shingle_words, containment),
            )
        )
    else:
        hits = _find_hits_by_join(
            corpus.texts, items, window, shingle_words, containment
        )
    return corpus.attach(hits.withColumn("contaminated", size("hit_words") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, without adding columns."""
    corpus = Corpus(docs)
    return corpus.without(
        find_contamination(corpus.keyed_texts, benchmark, **options).where(
            "contaminated"
        )
    )


def _find_hits_by_join(
    texts: DataFrame,
    items: DataFrame,
    window: int,
    shingle_words: int,
    containment: float,
) -> DataFrame:
    """Compute the same rows as :func:`_find_hits` using joins, broadcasting a table only if its measured size allows."""
    width = least("size", lit(shingle_words))
    n_shingles = col("size") - width + 1
    min_matches = ceil(F.round(n_shingles * containment, 9))

    def shingle_matches_at(position: Column) -> Column:
        return F.slice("stretch", position, width) == F.slice("words", position, width)

    @arrow_udf("bigint")
    def count_words(column: pa.Array) -> pa.Array:
        return apply_in_chunks(lambda chunk: pa.array(_words(chunk).counts), column)

    windows = materialize(_build_window_table(items, window))
    candidates = materialize(
        _find_candidates(texts, windows, shingle_words, n_shingles - min_matches + 1)
    )
    with_spans = candidates.join(
        _extract_candidate_spans(texts, candidates, window).hint("merge"),
        ["key", "start"],
    )
    candidate_pairs = lookup_join(
        with_spans, windows.select("window", "words"), ["window"]
    )
    verified = candidate_pairs.where(
        size(F.filter(sequence(lit(1), n_shingles), shingle_matches_at)) >= min_matches
    )
    matches = materialize(verified.select("key", "window", "start", "size"))

    hit_words = matches.select(
        "key", explode(sequence("start", col("start") + col("size") - 1)).alias("word")
    )
    matched_items = lookup_join(
        matches.select("key", "window").distinct(),
        windows.select("window", "item_ids"),
        ["window"],
    )
    combined = texts.select("key", count_words("text").alias("n_words")).unionByName(
        hit_words, allowMissingColumns=True
    )
    combined = combined.unionByName(
        matched_items.select("key", explode("item_ids").alias("item_id")),
        allowMissingColumns=True,
    )
    return combined.groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        sort_array(collect_set("word")).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _build_window_table(items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window, with its ``window`` id, ``words``, ``text`` and source ``item_ids``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _words(chunk["text"])
            starts, sizes = words.windows(window)
            columns = {
                "text": words.join_runs(starts, sizes),
                "words": _word_lists(words, starts, sizes),
            }
            yield pa.record_batch(
                {"item_id": chunk["item_id"].take(words.owner[starts]), **columns}
            )

    item_windows = spread(items).mapInArrow(
        extract_windows, "item_id string, text binary, words array<binary>"
    )
    windows = item_windows.groupBy("text", "words").agg(
        collect_set("item_id").alias("item_ids")
    )
    return windows.withColumn("window", monotonically_increasing_id())


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return each ``shingle`` hash of the given widths, with its word offset (``at``) and remaining word count (``left``)."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _words(chunk["text"])
            for width in widths:
                starts = np.flatnonzero(words.left >= width)
                positions = {
                    "at": words.position[starts].astype(np.int32),
                    "left": words.left[starts].astype(np.int32),
                }
                hashes = words.hash_runs(starts, width).view(np.int64)
                yield pa.record_batch(
                    {
                        "key": chunk["key"].take(words.owner[starts]),
                        **positions,
                        "shingle": hashes,
                    }
                )

    return texts.mapInArrow(
        extract_shingles, "key bigint, at int, left int, shingle bigint"
    )


def _find_candidates(
    texts: DataFrame, windows: DataFrame, shingle_words: int, prefix_length: Column
) -> DataFrame:
    """Return ``key, start, window, size`` for prefix shingle matches whose window lies within the document."""
    widths = windows.agg(collect_set(least(size("words"), lit(shingle_words)))).first()[
        0
    ]
    window_texts = windows.select(
        col("window").alias("key"), "text", size("words").alias("size")
    )
    by_width = [
        _explode_shingles(
            window_texts.where(least("size", lit(shingle_words)) == width), [width]
        )
        for width in widths
    ]
    shingles = reduce(
        DataFrame.union, by_width, _explode_shingles(window_texts.limit(0), [])
    )
    shingles = materialize(
        shingles.selectExpr(
            "shingle", "key AS window", "at AS place", "at + `left` AS size"
        )
    )
    window_counts = materialize_with_size(
        shingles.groupBy("shingle").agg(count("*").alias("n_windows"))
    )
    corpus_shingles = _explode_shingles(texts, widths)

    counts = window_counts.rows.join(
        apply_bloom_filter(corpus_shingles, window_counts, "shingle")
        .groupBy("shingle")
        .count(),
        "shingle",
        "left",
    )
    by_frequency = Window.partitionBy("window").orderBy(
        zeroifnull("count"), "n_windows", "place"
    )
    ranked = lookup_join(shingles, counts, ["shingle"]).withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = materialize_with_size(
        ranked.where(col("rank") <= prefix_length).select(shingles.columns)
    )

    probes = (
        corpus_shingles
        if prefixes.fits_broadcast
        else materialize(apply_bloom_filter(corpus_shingles, prefixes, "shingle"))
    )
    matched = lookup_join(probes, prefixes, ["shingle"]).withColumn(
        "start", col("at") - col("place")
    )
    in_bounds = (col("start") >= 0) & (col("left") >= col("size") - col("place"))
    return matched.where(in_bounds).select("key", "start", "window", "size").distinct()


def _extract_candidate_spans(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract a span (``stretch``) of up to ``window`` words at each candidate's ``key, start``."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _words(chunk["text"])
            starts = chunk["starts"].flatten()
            row_idx = segment_ids(chunk["starts"].value_lengths().to_numpy())
            word_idx = words.bounds[row_idx] + starts.to_numpy()
            spans = _word_lists(
                words, word_idx, np.minimum(words.left[word_idx], window)
            )
            yield pa.record_batch(
                {"key": chunk["key"].take(row_idx), "start": starts, "stretch": spans}
            )

    candidate_docs = join_one_to_one(
        texts,
        candidates.groupBy("key").agg(collect_set("start").alias("starts")),
        "key",
    )
    return materialize(
        candidate_docs.mapInArrow(
            extract_spans, "key bigint, start int, stretch array<binary>"
        )
    )


def _word_lists(words: Words, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return to_list_array(
        segment_ids(sizes),
        words.to_arrow().take(concat_ranges(starts, sizes)).cast(pa.binary()),
        len(starts),
    )


def _find_hits(texts: DataFrame, windows: "_Windows") -> DataFrame:
    """Find matches in two passes over the corpus: count the benchmark's shingles, then probe the prefix index."""
    windows_bc = broadcast_with_code(texts.sparkSession, windows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, counts = np.unique(
                windows_bc.value.matches(_words(chunk["text"]))[1], return_counts=True
            )
            yield pa.record_batch({"shingle": shingles, "n": counts})

    shingle_counts = (
        texts.mapInArrow(count_shingles, "shingle bigint, n bigint")
        .groupBy("shingle")
        .sum("n")
        .toArrow()
    )
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[shingle_counts[0].to_numpy()] = shingle_counts[1].to_numpy()
    prefixes_bc = broadcast_with_code(texts.sparkSession, windows.prefixes(frequencies))

    def probe_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield windows_bc.value.hits(chunk, prefixes_bc.value)

    return texts.mapInArrow(probe_index, _HITS_SCHEMA)


def _words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first.astype(np.int64) << 32) + second), 2**32)


class _Windows:
    """In-memory index of the distinct benchmark windows, their shingles and the items that contain them."""

    def __init__(
        self, items: pa.Table, window: int, shingle_words: int, containment: float
    ):
        words = _words(items["text"].combine_chunks())
        starts, sizes = words.windows(window)
        codes = words.join_runs(starts, sizes).dictionary_encode().indices.to_numpy()
        distinct_idx = np.unique(codes, return_index=True)[1]
        self.words = words.to_arrow()
        self.first = starts[distinct_idx]
        self.size = sizes[distinct_idx]

        self.width = np.minimum(self.size, shingle_words)
        self.widths = np.unique(self.width)
        self.n_shingles = self.size - self.width + 1
        self.n_needed = np.ceil(np.round(containment * self.n_shingles, 9)).astype(
            np.int64
        )
        hashes = words.hash_runs(
            concat_ranges(self.first, self.n_shingles),
            np.repeat(self.width, self.n_shingles),
        )
        shingle_codes, self.shingles = pd.Index(hashes).factorize()
        self.shingle_codes = shingle_codes.astype(np.int32)

        self.item_ids = items["item_id"].unique().drop_null().sort()
        item_idx = (
            pc.index_in(items["item_id"], self.item_ids)
            .fill_null(-1)
            .to_numpy()[words.owner[starts]]
        )
        window_ids, self.items = _distinct_pairs(
            codes[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self.item_offsets = sizes_to_offsets(
            np.bincount(window_ids, minlength=len(distinct_idx))
        )

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and shingle index of each benchmark shingle found in ``words``."""
        results = [(np.zeros(0, np.int64),) * 2]
        for width in self.widths:
            starts = np.flatnonzero(words.left >= width)
            shingle_idx = self.shingles.get_indexer(words.hash_runs(starts, width))
            results.append((starts[shingle_idx >= 0], shingle_idx[shingle_idx >= 0]))
        return tuple(map(np.concatenate, zip(*results)))

    def prefixes(
        self, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an inverted index of each window's rarest shingles: per-shingle offsets, window ids and in-window positions."""
        window = segment_ids(self.n_shingles)
        position = concat_ranges(0, self.n_shingles)
        n_windows = np.bincount(self.shingle_codes)
        by_frequency = np.lexsort(
            (n_windows[self.shingle_codes], frequencies[self.shingle_codes], window)
        )
        prefix = by_frequency[position <= (self.n_shingles - self.n_needed)[window]]
        prefix = prefix[np.argsort(self.shingle_codes[prefix])]
        offsets = sizes_to_offsets(
            np.bincount(self.shingle_codes[prefix], minlength=len(self.shingles))
        )
        return offsets, window[prefix], position[prefix]

    def hits(
        self, batch: pa.RecordBatch, prefixes: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> pa.RecordBatch:
        """Return one row per document in the batch, with its word count, matched word indices and item ids."""
        offsets, windows, positions = prefixes
        words = _words(batch["text"])
        match_starts, shingle_idx = self.matches(words)
        n_postings = offsets[shingle_idx + 1] - offsets[shingle_idx]
        occurrences = [(np.zeros(0, np.int64),) * 2]
        for chunk in chunk_slices(n_postings, _CANDIDATES_PER_BATCH):
            word_idx = np.repeat(match_starts[chunk], n_postings[chunk])
            posting_idx = concat_ranges(offsets[shingle_idx[chunk]], n_postings[chunk])
            window = windows[posting_idx]
            position = positions[posting_idx]
            in_bounds = (words.position[word_idx] >= position) & (
                words.left[word_idx] >= self.size[window] - position
            )
            starts = (word_idx - position)[in_bounds]
            window = window[in_bounds]
            is_contained = (
                self._count_shingles_in_place(words, starts, window)
                >= self.n_needed[window]
            )
            occurrences.append((starts[is_contained], window[is_contained]))

        starts, window = map(np.concatenate, zip(*occurrences))
        hit_idx = np.flatnonzero(
            coverage_mask(starts, starts + self.size[window], len(words))
        )
        row_idx, window = _distinct_pairs(words.owner[starts], window)
        n_items = self.item_offsets[window + 1] - self.item_offsets[window]
        row_idx, item_idx = _distinct_pairs(
            np.repeat(row_idx, n_items),
            self.items[concat_ranges(self.item_offsets[window], n_items)],
        )
        hit_words = to_list_array(
            words.owner[hit_idx], words.position[hit_idx].astype(np.int32), len(batch)
        )
        columns = [
            batch["key"],
            words.counts,
            hit_words,
            to_list_array(row_idx, self.item_ids.take(item_idx), len(batch)),
        ]
        return pa.record_batch(columns, ["key", "n_words", "hit_words", "item_ids"])

    def _count_shingles_in_place(
        self, words: Words, starts: np.ndarray, window: np.ndarray
    ) -> np.ndarray:
        sizes = self.size[window]
        n_shingles = self.n_shingles[window]
        doc_words = words.to_arrow().take(concat_ranges(starts, sizes))
        window_words = self.words.take(concat_ranges(self.first[window], sizes))
        cum_mismatches = sizes_to_offsets(
            pc.not_equal(doc_words, window_words).to_numpy(zero_copy_only=False)
        )
        shingle_starts = concat_ranges(sizes_to_offsets(sizes)[:-1], n_shingles)
        is_match = (
            cum_mismatches[shingle_starts + np.repeat(self.width[window], n_shingles)]
            == cum_mismatches[shingle_starts]
        )
        return np.bincount(segment_ids(n_shingles), is_match, minlength=len(window))
