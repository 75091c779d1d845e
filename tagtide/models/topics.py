"""A single topic model for a whole corpus: latent Dirichlet allocation (LDA) over a stable vocabulary.

The model is a matrix of ``k`` topics by at most ``vocabulary_size`` terms, regardless of corpus size.
Each iteration broadcasts it, computes expected topic-term counts in each task, and sums them into the
next model. MLlib's online LDA does this one document at a time, and takes several times as long.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    exp,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
    when,
)

from tagtide.functions.arrays import constant_array, array_argmax
from tagtide.kernels.topics import (
    add_expected_counts,
    document_mixtures,
    packed_blocks,
    term_affinities,
)
from tagtide.operators.features import VOCABULARY_SIZE, Vocabulary
from tagtide.operators.joins import lookup_join
from tagtide.session import get_shuffle_partitions
from tagtide.sources.folders import Folder
from tagtide.staging import materialize, materialize_with_metrics

N_TOPICS = 3
ITERATIONS = 10
TOP_WORDS = 15
SEED = 42
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and its fitted topic-term weight matrix, with topics as rows and terms as columns.

    A corpus with no terms yields no topics. Both Dirichlet priors are ``1 / k``.
    """

    vocabulary: Vocabulary
    counts: np.ndarray
    weighted: bool = False

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        terms_col: str,
        k: int = N_TOPICS,
        iterations: int = ITERATIONS,
        seed: int = SEED,
        weighted: bool = False,
        vocabulary_size: int = VOCABULARY_SIZE,
        min_df: int = 1,
    ) -> "TopicModel":
        """Fit ``k`` topics to the documents' term counts or, if ``weighted``, their TF-IDF weights."""
        vocabulary = Vocabulary.fit(documents, terms_col, vocabulary_size, min_df)
        return Corpus(vocabulary, documents, terms_col, weighted).fit(
            k, iterations, seed
        )

    @classmethod
    def load(cls, folder: Folder) -> "TopicModel":
        version = folder.latest_version()
        vocabulary = Vocabulary.load(version / "vocabulary")
        settings = version.read_settings()
        table = (
            folder.spark.read.parquet((version / "topics").path)
            .toArrow()
            .sort_by("term_index")
        )
        counts = np.array([column.to_numpy() for column in table.columns[1:]]).reshape(
            settings["k"], vocabulary.size
        )
        return cls(vocabulary, counts, settings["weighted"])

    def save(self, folder: Folder) -> None:
        def write(version: Folder) -> None:
            self.vocabulary.save(version / "vocabulary")
            self._by_term_index(self.counts).write.parquet((version / "topics").path)
            version.write_settings({"k": self.k, "weighted": self.weighted})

        folder.add_version(write)

    @property
    def k(self) -> int:
        return len(self.counts)

    def top_terms(self, n: int = TOP_WORDS) -> DataFrame:
        """Return each topic's ``n`` most probable terms as ``topic, place, term_index, term, weight``."""
        top_records = [
            {
                "topic": topic,
                "place": rank,
                "term_index": index,
                "weight": weights[index],
            }
            for topic, weights in enumerate(self._probabilities())
            for rank, index in enumerate(
                np.argsort(-weights, kind="stable")[:n].tolist(), 1
            )
        ]
        schema = "array<struct<topic int, place int, term_index int, weight double>>"
        top_df = self.vocabulary.table.sparkSession.range(1).select(
            inline(constant_array(top_records, schema))
        )
        # The broadcast side has at most k * n rows.
        joined = self.vocabulary.table.join(broadcast(top_df), "term_index")
        return joined.select("topic", "place", "term_index", "term", "weight")

    def describe(self, n: int = TOP_WORDS) -> DataFrame:
        """Aggregate :meth:`top_terms` into one row per topic: ``termIndices, termWeights, topicWords``."""
        terms = sort_array(
            collect_list(struct("place", "term_index", "weight", "term"))
        )
        aliases = {
            "term_index": "termIndices",
            "weight": "termWeights",
            "term": "topicWords",
        }
        array_cols = (terms[field].alias(name) for field, name in aliases.items())
        return self.top_terms(n).groupBy("topic").agg(*array_cols).orderBy("topic")

    def transform(self, documents: DataFrame, terms_col: str) -> DataFrame:
        """Add ``topic_weights`` and ``main_topic``; both are null for documents with no in-vocabulary terms."""
        if not self.k:
            scored = documents.withColumn(
                "topic_weights", lit(None).cast("array<double>")
            )
        else:
            broadcast_affinities = documents.sparkSession.sparkContext.broadcast(
                term_affinities(self.counts + 1 / self.k)
            )

            @arrow_udf("array<double>")
            def infer_topic_weights(indices: pa.Array, values: pa.Array) -> pa.Array:
                return document_mixtures(indices, values, broadcast_affinities.value)

            vectors = self.vocabulary.with_vectors(documents, terms_col, self.weighted)
            scored = vectors.select(
                *documents.columns,
                infer_topic_weights(*_entries("features")).alias("topic_weights"),
            )
        return scored.withColumn("main_topic", array_argmax(col("topic_weights")))

    def perplexity(self, documents: DataFrame, terms_col: str) -> float | None:
        """Compute perplexity on unseen documents by predicting every second term from the rest; lower is better.

        This is document completion (Wallach et al., "Evaluation Methods for Topic Models", 2009).
        Return ``None`` if there are no held-out terms to score.
        """
        if not self.k:
            return None
        split_docs = documents.select(
            F.filter(terms_col, lambda _, i: i % 2 == 0).alias("given"),
            F.filter(terms_col, lambda _, i: i % 2 == 1).alias("asked"),
        )
        held_out = self.transform(split_docs, "given").select(
            "topic_weights", explode_outer("asked").alias("term")
        )
        likelihood = sum(
            col("topic_weights")[topic] * col(f"topic_{topic}")
            for topic in range(self.k)
        )
        return (
            lookup_join(held_out, self._term_probabilities(), ["term"])
            .agg(exp(-avg(log(likelihood))))
            .first()[0]
        )

    def coherence(
        self, documents: DataFrame, terms_col: str, n: int = TOP_WORDS
    ) -> DataFrame:
        """Return :meth:`describe` plus ``coherence``: how strongly a topic's top ``n`` words co-occur in the documents.

        The score is the mean normalised pointwise mutual information (NPMI) over word pairs (Bouma, 2009),
        ranging from -1 for words that never co-occur to 1 for words that always do.
        """
        topics = materialize(self.describe(n))
        word_lists = constant_array(
            [row.topicWords for row in sorted(topics.collect())], "array<array<string>>"
        )
        presence_flags = F.transform(
            word_lists,
            lambda words: F.transform(
                words, lambda word: array_contains(terms_col, word)
            ),
        )
        pattern_counts = (
            documents.select(posexplode(presence_flags).alias("topic", "held"))
            .groupBy("topic", "held")
            .count()
        )
        index_pairs = constant_array(
            list(combinations(range(n), 2)), "array<array<int>>"
        )
        pairs = pattern_counts.withColumn("pair", explode(index_pairs))

        def doc_fraction(has_words: Column) -> Column:
            return F.sum(col("count") * has_words.cast("int")) / F.sum("count")

        has_first, has_second = (get("held", col("pair")[i]) for i in (0, 1))
        p_first = doc_fraction(has_first)
        p_second = doc_fraction(has_second)
        p_joint = doc_fraction(has_first & has_second)
        npmi = (
            when(p_joint == 0, -1.0)
            .when(p_joint == 1, 1.0)
            .otherwise(log(p_first * p_second) / log(p_joint) - 1)
        )
        scores = (
            pairs.filter(has_second.isNotNull())
            .groupBy("topic", "pair")
            .agg(npmi.alias("score"))
        )
        return topics.join(
            scores.groupBy("topic").agg(avg("score").alias("coherence")),
            "topic",
            "left",
        )

    def _probabilities(self) -> np.ndarray:
        smoothed = self.counts + 1 / max(self.k, 1)
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def _term_probabilities(self) -> DataFrame:
        """Return one row per ``term``, with a probability column for each topic."""
        terms = self.vocabulary.table.select("term_index", "term")
        return terms.join(self._by_term_index(self._probabilities()), "term_index")

    def _by_term_index(self, matrix: np.ndarray) -> DataFrame:
        columns = {f"topic_{topic}": row for topic, row in enumerate(matrix)}
        table = pa.table({"term_index": np.arange(self.vocabulary.size), **columns})
        return self.vocabulary.table.sparkSession.createDataFrame(table)


def _entries(vector_col: str) -> list[Column]:
    return [unwrap_udt(vector_col)[name].alias(name) for name in ("indices", "values")]


class Corpus:
    """Documents materialised as blocks of vectors, so iterations do not reprocess the text or individual rows."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        documents: DataFrame,
        terms_col: str,
        weighted: bool = False,
    ):
        self._vocabulary = vocabulary
        self._weighted = weighted
        vectors = vocabulary.entries(documents, terms_col, weighted)
        blocks = vectors.mapInArrow(
            packed_blocks, "n_documents bigint, terms binary, weights binary"
        )
        self._blocks, metrics = materialize_with_metrics(blocks, n=F.sum("n_documents"))
        self.n_documents = metrics["n"] or 0

    def fit(self, k: int, iterations: int, seed: int) -> TopicModel:
        """Fit ``k`` topics from a near-uniform random initialisation. Each iteration is a full pass over the corpus."""
        if not self.n_documents:
            return TopicModel(
                self._vocabulary, np.zeros((0, self._vocabulary.size)), self._weighted
            )
        counts = np.random.default_rng(seed).gamma(
            100, 1 / 100, (k, self._vocabulary.size)
        )
        for _ in range(iterations):
            counts = self._expected_counts(term_affinities(counts + 1 / k))
        return TopicModel(self._vocabulary, counts, self._weighted)

    def _expected_counts(self, affinities: np.ndarray) -> np.ndarray:
        """Compute partial expected counts in each task, then shuffle and sum them by matrix slice."""
        spark = self._blocks.sparkSession
        broadcast_affinities = spark.sparkContext.broadcast(affinities)
        n_slices = get_shuffle_partitions(spark)

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(broadcast_affinities.value.shape)
            for batch in batches:
                add_expected_counts(counts, batch, broadcast_affinities.value)
            slices = [
                part.tobytes() for part in np.array_split(counts.ravel(), n_slices)
            ]
            yield pa.record_batch({"slice": np.arange(n_slices), "counts": slices})

        def sum_counts(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                np.frombuffer(part)
                for batch in batches
                for part in batch["counts"].to_pylist()
            )
            yield pa.record_batch(
                {"slice": [key[0].as_py()], "counts": [total.tobytes()]}
            )

        schema = "slice bigint, counts binary"
        # Each task emits a full count matrix, so scale the number of tasks with the cores, not the corpus size.
        shards = self._blocks.coalesce(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        sums = (
            shards.mapInArrow(compute_partial_counts, schema)
            .groupBy("slice")
            .applyInArrow(sum_counts, schema)
            .toArrow()
        )
        broadcast_affinities.destroy()
        return np.frombuffer(
            b"".join(sums.sort_by("slice")["counts"].to_pylist())
        ).reshape(affinities.shape)
