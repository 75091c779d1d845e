"""DataFrame-backed topic models. Unlike MLlib's LDA, they can be fitted many at a time and updated incrementally.

Models are stored as rows of ``corpus, term, counts``, where ``counts`` holds the term's count
for each topic. Documents are partitioned into shards of bounded size. Each iteration re-estimates the
counts within each shard and then aggregates them by term, so a corpus of any size is distributed across
many tasks and the result does not depend on the sharding. A single-shard corpus needs no cross-shard
aggregation, and runs all its iterations in a single step.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from tagtide.kernels.topics import refine_shard
from tagtide.models.topics import ITERATIONS, N_TOPICS, SEED, TOP_WORDS
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordering import top_per_group
from tagtide.session import get_shuffle_partitions
from tagtide.staging import cached, materialize, materialize_with_size

_SHARD_KEYS = ("corpus", "shard")


class Corpora:
    """Sharded ``corpus, words`` rows, filtered to corpora with at least ``min_docs`` documents.

    ``sizes`` lists each such ``corpus`` with its ``n_docs`` and ``n_shards``. Set ``min_shards`` to
    increase parallelism when there are too few corpora to use all cores.
    """

    def __init__(
        self,
        documents: DataFrame,
        min_docs: int = 1,
        words_per_shard: int = 1_000_000,
        min_shards: int = 1,
    ):
        # Materialise the generated IDs so that shard assignment is stable across task retries.
        docs_with_ids = materialize(
            documents.select(
                "corpus", "words", monotonically_increasing_id().alias("serial")
            )
        )
        n_words = array_size("words")
        is_multi_shard = col("n_shards") > 1
        n_shards = greatest(ceil(F.sum(n_words) / words_per_shard), lit(min_shards))
        sizes = docs_with_ids.groupBy("corpus").agg(
            count("*").alias("n_docs"), n_shards.alias("n_shards")
        )
        self.sizes = materialize_with_size(
            sizes.filter(col("n_docs") >= min_docs), n_split=count_if(is_multi_shard)
        )
        self.n_split = self.sizes.totals["n_split"]

        docs_with_sizes = lookup_join(
            docs_with_ids.filter(n_words > 0), self.sizes, ["corpus"]
        )
        columns = (
            "corpus",
            pmod(xxhash64("serial"), col("n_shards")).alias("shard"),
            "words",
        )
        self.whole = docs_with_sizes.filter(~is_multi_shard).select(*columns)
        self.split = docs_with_sizes.filter(is_multi_shard).select(*columns)


@dataclass(frozen=True)
class GroupedTopics:
    """Latent Dirichlet allocation, fitted separately to each corpus."""

    k: int = N_TOPICS
    iterations: int = ITERATIONS
    seed: int = SEED

    @property
    def _topics(self) -> list[str]:
        return [f"topic_{topic}" for topic in range(self.k)]

    @property
    def _smoothing(self) -> float:
        return 1 / self.k

    def fit(self, corpora: Corpora, prior_models: DataFrame | None = None) -> DataFrame:
        """Fit one model per corpus. Given ``prior_models``, return only the increments to their counts."""
        results, prev_counts = [], None
        if prior_models is not None:
            topic_cols = (
                col("counts")[index].alias(topic)
                for index, topic in enumerate(self._topics)
            )
            prev_counts = prior_models.select("corpus", "term", *topic_cols)
        if corpora.n_split:
            results.append(self._fit_split(corpora.split, prev_counts))
        if corpora.n_split < corpora.sizes.n_rows or not results:
            results.append(self._fit_whole(corpora.whole, prev_counts))
        counts = reduce(
            DataFrame.unionByName, (df.drop("shard") for df in results)
        ).filter(isnotnull("term"))
        return counts.groupBy("corpus", "term").agg(
            array(*map(F.sum, self._topics)).alias("counts")
        )

    def top_words(self, models: DataFrame, n: int = TOP_WORDS) -> DataFrame:
        """Return each topic's top ``n`` terms: ``corpus, topic, place, term, weight`` and ``n_terms`` (vocabulary size)."""
        term_counts = materialize(models).select(
            "corpus", "term", posexplode("counts").alias("topic", "count")
        )
        smoothed = col("count") + self._smoothing
        totals = term_counts.groupBy("corpus", "topic").agg(
            F.sum(smoothed).alias("total"), count("*").alias("n_terms")
        )
        top_terms = top_per_group(
            term_counts, ["corpus", "topic"], [desc("count"), "term"], n
        )
        return top_terms.join(totals, ["corpus", "topic"]).select(
            "corpus",
            "topic",
            "place",
            "term",
            (smoothed / col("total")).alias("weight"),
            "n_terms",
        )

    def _fit_whole(
        self, documents: DataFrame, prev_counts: DataFrame | None
    ) -> DataFrame:
        counts = self._first_counts(documents, prev_counts)
        return self._refined(
            documents, counts, self._prior(counts, prev_counts), self.iterations
        )

    def _fit_split(
        self, documents: DataFrame, prev_counts: DataFrame | None
    ) -> DataFrame:
        # Cache the documents partitioned by shard, so only the counts are shuffled between iterations.
        with cached(
            documents.repartition(
                get_shuffle_partitions(documents.sparkSession), *_SHARD_KEYS
            )
        ) as partitioned:
            counts = self._first_counts(partitioned, prev_counts)
            prior = materialize(self._prior(counts, prev_counts))
            for _ in range(self.iterations):
                counts = materialize(
                    self._refined(partitioned, counts, prior, iterations=1)
                )
        return counts

    def _sums_with_totals(self, df: DataFrame, *keys: str) -> DataFrame:
        """Sum the topic columns by ``keys`` and term, adding a subtotal row with a null term for each key."""
        expanded = df.withColumn("term", explode(array("term", lit(None))))
        return expanded.groupBy(*keys, "term").agg(
            *(F.sum(topic).alias(topic) for topic in self._topics)
        )

    def _random_share(self, topic: str) -> Column:
        """Draw an exponential sample determined by term, topic and seed, so all shards initialise identically."""
        uniform = (
            shiftrightunsigned(xxhash64("term", lit(topic), lit(self.seed)), 32) + 0.5
        ) / 2**32
        return -log(uniform) / self.k

    def _first_counts(
        self, documents: DataFrame, prev_counts: DataFrame | None
    ) -> DataFrame:
        """Initialise counts per shard and term: random to break topic symmetry, or zero if a previous model does so."""
        term_counts = (
            documents.select(*_SHARD_KEYS, explode("words").alias("term"))
            .groupBy(*_SHARD_KEYS, "term")
            .count()
        )
        weights = {
            topic: self._random_share(topic) if prev_counts is None else 0.0
            for topic in self._topics
        }
        counts = term_counts.withColumns(
            {topic: col("count") * weight for topic, weight in weights.items()}
        )
        return materialize(self._sums_with_totals(counts, *_SHARD_KEYS))

    def _prior(self, counts: DataFrame, prev_counts: DataFrame | None) -> DataFrame:
        """Build each corpus's prior: the smoothing pseudocount for every term, plus any previous counts."""
        zeros = dict.fromkeys(self._topics, lit(0.0))
        base_counts = (
            counts.select("corpus", "term").filter(isnotnull("term")).withColumns(zeros)
        )
        if prev_counts is not None:
            base_counts = base_counts.unionByName(prev_counts)
        smoothed = (
            (F.sum(topic) + self._smoothing).alias(topic) for topic in self._topics
        )
        return self._sums_with_totals(
            base_counts.groupBy("corpus", "term").agg(*smoothed), "corpus"
        )

    def _refined(
        self, documents: DataFrame, counts: DataFrame, prior: DataFrame, iterations: int
    ) -> DataFrame:
        """Aggregate the counts by term across shards, then re-estimate each shard's own counts."""
        topics, smoothing = self._topics, self._smoothing

        def refine(shard_documents: pa.Table, shard_counts: pa.Table) -> pa.Table:
            return refine_shard(
                shard_documents, shard_counts, topics, smoothing, iterations
            )

        # Each window partition holds one row per shard, plus one for the prior.
        term_window = Window.partitionBy("corpus", "term")
        other_counts = {
            f"rest_{topic}": F.sum(topic).over(term_window) - col(topic)
            for topic in topics
        }
        aggregated = (
            counts.unionByName(prior, allowMissingColumns=True)
            .withColumns(other_counts)
            .filter(isnotnull("shard"))
        )
        # Both sides of the cogroup derive from the documents, so toDF assigns new column IDs to avoid ambiguity.
        shards = documents.groupBy(*_SHARD_KEYS).cogroup(
            aggregated.toDF(*aggregated.columns).groupBy(*_SHARD_KEYS)
        )
        return shards.applyInArrow(refine, counts.schema.toNullable())
