"""Exact Jaccard similarity self-join on word shingles, using token-combination prefix filtering.

Each document's shingles are sorted by document frequency, so similar documents must overlap in a
prefix of that order. A rare shingle is a signature by itself. Frequent shingles would generate too
many candidate pairs, so only combinations of two or three of them are used as signatures, and the
prefix is extended until there are no false negatives. See Wang et al., "Local Similarity Search for
Unstructured Text" (2016).

Exact duplicates are represented by their first occurrence and are never expanded into pairs during
clustering. Each document is first compared with one hub, the candidate with the lowest fraction of
shingles unique to it, which connects a cluster (``family``) of near-duplicates in a linear number of
comparisons. All candidate pairs that still span different components are then verified.
The full set of matching pairs is also available, at a cost proportional to its size.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    stack,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.llm.corpus import Corpus, join_one_to_one, total_text_bytes
from tagtide.llm.parcels import (
    PARCELS,
    bucket_count,
    deliver,
    find_heavy_hitters,
    pack_parcels,
    shuffle_records,
)
from tagtide.llm.ragged import (
    chunk_slices,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_ranks,
)
from tagtide.llm.words import Words, combine_hashes, mix, chunk_batches
from tagtide.operators.graphs import connected_components
from tagtide.operators.joins import lookup_join, salted_join
from tagtide.staging import materialize, materialize_with_size, with_column_no_pushdown

_BUCKET_TEXT_BYTES = 6 * 1024 * 1024
_SHINGLES_AT_A_TIME = 250_000
_DOCUMENTS_PER_BLOCK = 256
_POSTING = pa.schema([("shingle", pa.uint64()), ("key", pa.int64())])
_COUNTED = pa.schema(
    [("key", pa.int64()), ("shingles", pa.int64()), ("frequencies", pa.int64())]
)


class JaccardJoin:
    """Link documents whose Jaccard similarity is at least ``threshold``.

    Texts are split on ASCII whitespace, with A to Z lower-cased. Each document is represented by its
    set of ``shingle_words``-word shingles, identified by a 64-bit hash. A shorter text is a single
    shingle, and a null text or one without words matches nothing. Rows with null or duplicate ids
    are treated as separate documents, and output columns overwrite existing columns of the same name.
    A shingle whose document frequency exceeds k of the ``class_limits`` is indexed in combinations of
    k + 1; the limits affect only performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        shingle_words: int = 5,
        class_limits: tuple[int, ...] = (64, 16_384),
    ):
        self._similarity = Fraction(threshold).limit_denominator(10_000)
        self._class_limits = class_limits
        if not 0 < self._similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._corpus = Corpus(docs)
        self._originals = materialize(_originals(self._corpus.texts))
        duplicate_keys = self._originals.where("key != original").select("key")
        texts = join_one_to_one(self._corpus.texts, duplicate_keys, "key", "left_anti")
        self._sizes = materialize(_set_sizes(texts, shingle_words))
        shared_shingles = _shared_shingles(texts, shingle_words).join(
            self._sizes, "key"
        )
        self._sets = materialize(
            shared_shingles.where(
                _meets_threshold(F.size("shingles"), col("size"), self._similarity)
            )
        )

    def groups(self) -> DataFrame:
        """Assign each document to its connected component of near-duplicates.

        Adds ``n_shingles``, ``component_id`` (the id of the component's first document) and
        ``is_representative``, which is true only for that document, even among duplicate rows.
        """
        components = _components(self._sets, self._postings(), self._similarity)
        by_original = self._sizes.join(components, "key", "left").withColumnRenamed(
            "key", "original"
        )
        representative_key = when(col("size") == 0, col("key")).otherwise(
            coalesce("component", "original")
        )
        members = lookup_join(self._originals, by_original, ["original"]).select(
            "key", "size", representative_key.alias("first")
        )
        with_ids = self._with_id(members, "first", "component_id")
        is_representative = (col("key") == col("first")).alias("is_representative")
        return self._corpus.attach(
            with_ids.select(
                "key",
                col("size").alias("n_shingles"),
                "component_id",
                is_representative,
            )
        )

    def pairs(self) -> DataFrame:
        """Return one ``doc_id, other_id, similarity`` row per matching pair of distinct texts, earlier text first.

        A text is identified by its first document; :meth:`link_counts` maps exact duplicates to that id.
        """
        with_ids = self._with_id(
            self._with_id(self._links, "key", "doc_id"), "other", "other_id"
        )
        return with_ids.select("doc_id", "other_id", "similarity")

    def link_counts(self) -> DataFrame:
        """Add ``original_id`` (the first document with the same text) and ``n_links`` to each document.

        ``n_links`` is the number of other documents it matches. Exact duplicates are counted without generating pairs.
        """
        copy_counts = materialize(
            self._originals.groupBy("original").agg(count("*").alias("n"))
        )
        endpoints = stack(lit(2), "key", "other", "other", "key").alias(
            "original", "other"
        )
        near_match_counts = lookup_join(
            self._links.select(endpoints), copy_counts.toDF("other", "n"), ["other"]
        ).select("original", "n")
        non_empty_keys = self._sizes.where("size > 0").select(
            col("key").alias("original")
        )
        exact_match_counts = copy_counts.join(non_empty_keys, "original").select(
            "original", col("n") - 1
        )
        totals = (
            near_match_counts.union(exact_match_counts)
            .groupBy("original")
            .agg(F.sum("n").alias("n"))
        )
        with_ids = self._with_id(
            lookup_join(self._originals, totals, ["original"], "left"),
            "original",
            "original_id",
        )
        return self._corpus.attach(
            with_ids.select("key", "original_id", zeroifnull("n").alias("n_links"))
        )

    def _postings(self) -> DataFrame:
        return materialize(
            _signatures(self._sets, self._similarity, self._class_limits)
        )

    @cached_property
    def _links(self) -> DataFrame:
        postings = self._postings()
        shared_signatures = (
            postings.groupBy("signature")
            .agg(count("*").alias("n_documents"))
            .where("n_documents > 1")
        )
        singleton_clusters = materialize(
            salted_join(postings, shared_signatures, ["signature"])
        ).withColumn("family", col("key"))
        endpoints = least("key", "other").alias("key"), greatest("key", "other").alias(
            "other"
        )
        candidates = materialize(
            _cross_family_pairs(singleton_clusters, self._similarity)
            .select(*endpoints)
            .distinct()
        )
        return materialize(_verified(candidates, self._sets, self._similarity))

    def _with_id(self, df: DataFrame, key: str, name: str) -> DataFrame:
        return lookup_join(df, self._corpus.select("doc_id").toDF(key, name), [key])


def near_duplicates(docs: DataFrame, *settings, **options) -> DataFrame:
    """Group near-duplicate documents; a convenience wrapper for :meth:`JaccardJoin.groups`."""
    return JaccardJoin(docs, *settings, **options).groups()


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first document of each :func:`near_duplicates` group, without adding columns."""
    corpus = Corpus(docs)
    return corpus.without(
        near_duplicates(corpus.keyed_texts, **options).where(~col("is_representative"))
    )


def _meets_threshold(overlap: Column, union: Column, similarity: Fraction) -> Column:
    return (
        overlap.cast("bigint") * similarity.denominator >= union * similarity.numerator
    )


def _originals(texts: DataFrame) -> DataFrame:
    """Return ``key, original``, mapping each document to the first document with the same text."""
    digests = materialize(texts.select("key", unhex(sha2("text", 256)).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("key").alias("first"), count("*").alias("n_copies")
    )
    joined = lookup_join(digests, groups.where("n_copies > 1"), ["digest"], "left")
    return joined.select("key", coalesce("first", "key").alias("original"))


def _shingles(
    chunk: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their row indices."""
    words = Words(chunk["text"], lower=True)
    starts, sizes = words.windows(shingle_words)
    shingles = words.hash_runs(starts, sizes)
    row_ids = words.owner[starts]
    is_first_occurrence = ~pd.Index(combine_hashes(shingles, row_ids)).duplicated()
    return shingles[is_first_occurrence], row_ids[is_first_occurrence]


def _set_sizes(texts: DataFrame, shingle_words: int) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            sizes = np.bincount(
                _shingles(chunk, shingle_words)[1], minlength=len(chunk)
            )
            yield pa.record_batch({"key": chunk["key"], "size": sizes})

    return texts.mapInArrow(count_shingles, "key bigint, size bigint")


def _shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``key, shingles, frequencies``: shingles found in multiple documents, with their document frequencies.

    Postings are shuffled by shingle and counted. To avoid skew, postings of a heavy hitter are partitioned
    by document instead and all get the same estimated frequency, which is enough for a consistent sort order.
    """
    n_buckets = bucket_count(
        texts.sparkSession, total_text_bytes(texts), _BUCKET_TEXT_BYTES
    )
    heavy_hitters = find_heavy_hitters(
        texts, lambda chunk: _shingles(chunk, shingle_words)[0]
    )

    def partition_postings(chunk: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
        shingles, row_ids = _shingles(chunk, shingle_words)
        keys = chunk["key"].to_numpy()[row_ids]
        partition_keys = np.where(
            heavy_hitters.value.index.get_indexer(shingles) >= 0, mix(keys), shingles
        )
        return pa.table([shingles, keys], _POSTING.names), partition_keys % n_buckets

    def count_frequencies(_: int, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        shingles, keys = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        codes, unique_shingles = pd.factorize(shingles)
        estimates = heavy_hitters.value.reindex(
            unique_shingles, fill_value=0
        ).to_numpy()
        frequencies = np.where(estimates > 0, estimates, np.bincount(codes))[codes]
        shared_postings = pa.table(
            [keys, shingles.view(np.int64), frequencies], _COUNTED.names
        ).filter(frequencies > 1)
        return pack_parcels(
            shared_postings,
            mix(shared_postings["key"].to_numpy()) % n_buckets,
            _COUNTED,
        )

    def group_by_document(_: int, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        by_key = pa.Table.from_batches(batches).group_by("key", use_threads=False)
        return by_key.aggregate(
            [("shingles", "list"), ("frequencies", "list")]
        ).rename_columns(_COUNTED.names)

    counted_postings = shuffle_records(
        texts, n_buckets, _POSTING, partition_postings, count_frequencies, PARCELS
    )
    output_schema = "key bigint, shingles array<bigint>, frequencies array<bigint>"
    return deliver(
        counted_postings, n_buckets, _COUNTED, group_by_document, output_schema
    )


def _signatures(
    sets: DataFrame, similarity: Fraction, class_limits: tuple[int, ...]
) -> DataFrame:
    """Return ``signature, key, size, n_own, reach``; ``reach`` bounds the overlap if no earlier signature is shared.

    Both documents in a pair must build their combinations the same way, so they use the smaller set size
    rounded down to a power of two. Each document emits signatures for every such ``scale`` a match could have.
    """

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(
                batch["size"].to_numpy(), _SHINGLES_AT_A_TIME
            ):
                yield _prefix_combinations(batch[chunk_slice], similarity, class_limits)

    powers = array(*(lit(2**exponent).cast("bigint") for exponent in range(31)))
    size = col("size")
    scales = F.filter(
        powers,
        lambda scale: (scale <= size)
        & _meets_threshold(2 * scale - 1, size, similarity),
    )
    sets_by_scale = sets.withColumn("scale", explode(scales))
    return sets_by_scale.mapInArrow(
        generate_signatures,
        "signature bigint, key bigint, size bigint, n_own bigint, reach bigint",
    )


def _prefix_combinations(
    sets: pa.RecordBatch, similarity: Fraction, class_limits: tuple[int, ...]
) -> pa.RecordBatch:
    """Generate the signatures for each row's prefix.

    Shingles of class k are hashed into buckets, and any k in the same bucket form a signature. A document
    that shares no signature has at most k - 1 shingles from each bucket, so each additional one is a
    guaranteed mismatch. The prefix ends once there are more mismatches than the threshold allows.
    The bucket count is low enough for every set to reach that point.
    """
    size = sets["size"].to_numpy()
    scale = sets["scale"].to_numpy()
    n_shared = sets["shingles"].value_lengths().to_numpy()
    row_ids = segment_ids(n_shared)
    shingles, frequencies = (
        sets[name].flatten().to_numpy() for name in ("shingles", "frequencies")
    )
    order = np.lexsort((shingles, frequencies, row_ids))
    shingles = shingles[order].view(np.uint64)
    frequencies = frequencies[order]

    n_classes = len(class_limits) + 1
    n_buckets = (
        scale
        * similarity.numerator
        // (similarity.denominator * (sum(range(n_classes)) + 1))
    )[row_ids]
    combination_size = np.where(
        n_buckets > 0, np.searchsorted(sorted(class_limits), frequencies) + 1, 1
    )
    bucket = (shingles >> 1).astype(np.int64) % np.maximum(n_buckets, 1)
    bucket = (
        (sizes_to_offsets(scale)[row_ids] + bucket) * n_classes + combination_size - 1
    )
    bucket_order = np.argsort(bucket, kind="stable")
    bucket_rank = run_ranks(bucket[bucket_order])
    completes_signature = np.empty(len(row_ids), bool)
    completes_signature[bucket_order] = (
        bucket_rank >= combination_size[bucket_order] - 1
    )

    n_mismatches = sizes_to_offsets(completes_signature)
    max_overlap = n_shared[row_ids] - (
        n_mismatches[:-1] - n_mismatches[sizes_to_offsets(n_shared)[row_ids]]
    )
    in_prefix = completes_signature & (
        max_overlap * similarity.denominator >= size[row_ids] * similarity.numerator
    )

    # Build each combination from its last shingle by adding earlier shingles from the same bucket.
    cursor = np.flatnonzero(in_prefix[bucket_order])
    last_idx = bucket_order[cursor]
    signature = combine_hashes(shingles[last_idx], scale[row_ids[last_idx]])
    completed = []
    for n_selected in range(1, n_classes + 1):
        is_complete = combination_size[last_idx] == n_selected
        completed.append((signature[is_complete], last_idx[is_complete]))
        n_earlier = np.where(is_complete, 0, bucket_rank[cursor])
        cursor = concat_ranges(cursor - n_earlier, n_earlier)
        last_idx = np.repeat(last_idx, n_earlier)
        signature = combine_hashes(
            np.repeat(signature, n_earlier), shingles[bucket_order[cursor]]
        )

    signature, last_idx = map(np.concatenate, zip(*completed))
    signature_rows = row_ids[last_idx]
    columns = [
        signature.view(np.int64),
        sets["key"].take(signature_rows),
        size[signature_rows],
        (size - n_shared)[signature_rows],
        max_overlap[last_idx],
    ]
    return pa.record_batch(columns, ["signature", "key", "size", "n_own", "reach"])


def _components(
    sets: DataFrame, postings: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return ``key, component`` for documents with at least one match."""
    hub_candidate = struct(
        (col("n_own") / col("size")).alias("own_share"), "key", "size", "reach"
    )
    hubs = postings.groupBy("signature").agg(
        F.min(hub_candidate).alias("other"), count("*").alias("n_documents")
    )
    postings = materialize(
        salted_join(postings, hubs.where("n_documents > 1"), ["signature"])
    )
    best_hubs = (
        postings.where(_passes_pair_filters(similarity))
        .groupBy("key")
        .agg(F.min("other")["key"].alias("other"))
    )
    hub_links = _verified(
        materialize(best_hubs.where("key != other")), sets, similarity
    )
    clusters = materialize_with_size(
        connected_components(hub_links.select("key", "other")).toDF("key", "family")
    )

    clustered_postings = lookup_join(postings.drop("other"), clusters, ["key"], "left")
    cross_pairs = materialize_with_size(
        _cross_family_pairs(
            clustered_postings.withColumn("family", coalesce("family", "key")),
            similarity,
        )
    )
    if not cross_pairs.n_rows:
        return clusters.rows.toDF("key", "component")
    merged = connected_components(
        _verified(cross_pairs.rows, sets, similarity).select("family", "other_family")
    )
    relabelled = lookup_join(
        clusters.rows, merged.toDF("family", "component"), ["family"], "left"
    )
    return (
        relabelled.select("key", coalesce("component", "family").alias("component"))
        .union(merged)
        .distinct()
    )


def _passes_pair_filters(similarity: Fraction) -> Column:
    """Check whether a posting and the posting in ``other`` pass the length and positional filters."""
    overlap = least("reach", "other.reach")
    return _meets_threshold(
        overlap, col("size") + col("other.size") - overlap, similarity
    )


def _cross_family_pairs(postings: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``key, family, other, other_family`` for every candidate pair that spans two clusters.

    At least one document in such a pair is outside the signature's largest cluster, so only those documents
    probe for matches. Each signature's documents are split into blocks, and probes are replicated to every block.
    """
    cluster_stats = postings.groupBy("signature", "family").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    signature_stats = cluster_stats.groupBy("signature").agg(
        F.max(struct("n", "family"))["family"].alias("largest"),
        F.min("size").alias("least_size"),
        count("*").alias("n_families"),
    )
    can_match = _meets_threshold(
        col("reach"), col("size") + col("least_size") - col("reach"), similarity
    )
    members = materialize(
        lookup_join(
            postings, signature_stats.where("n_families > 1"), ["signature"]
        ).where(can_match)
    )
    n_blocks = ceil(col("n_documents") / _DOCUMENTS_PER_BLOCK)
    probes = members.where("family != largest").select(
        "signature",
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
        struct("key", "size", "reach", "family").alias("other"),
    )
    pairs = members.withColumn("block", pmod(xxhash64("key"), n_blocks)).join(
        probes, ["signature", "block"]
    )
    is_canonical_pair = (col("family") == col("largest")) | (
        col("family") < col("other.family")
    )
    output_cols = [
        "key",
        "family",
        col("other.key").alias("other"),
        col("other.family").alias("other_family"),
    ]
    return (
        pairs.where(is_canonical_pair & _passes_pair_filters(similarity))
        .select(output_cols)
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the ``key, other`` pairs that meet the Jaccard threshold and add their ``similarity``."""
    sets = sets.select("key", "size", "shingles")
    other_sets = sets.toDF("other", "other_size", "other_shingles").join(
        pairs.select("other").distinct(), "other"
    )
    joined = lookup_join(salted_join(pairs, sets, ["key"]), other_sets, ["other"])
    with_overlap = with_column_no_pushdown(
        joined, "overlap", F.size(array_intersect("shingles", "other_shingles"))
    )
    union = col("size") + col("other_size") - col("overlap")
    matches = with_overlap.where(_meets_threshold(col("overlap"), union, similarity))
    return matches.select(*pairs.columns, (col("overlap") / union).alias("similarity"))
