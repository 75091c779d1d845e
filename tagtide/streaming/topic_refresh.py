"""Incremental topic model updates from a stream of posts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_diff, greatest, lit

from tagtide.functions.values import day_of
from tagtide.models.grouped_topics import Corpora, GroupedTopics
from tagtide.models.topics import TOP_WORDS
from tagtide.operators.annotation import Annotator
from tagtide.sources.folders import Folder
from tagtide.sources.stores import MergeTable
from tagtide.staging import spread
from tagtide.streaming.job import StreamJob


class TopicRefresh(StreamJob):
    """Fits each micro-batch with the stored model as its prior, so no post is read twice.

    Topic IDs are stable across batches, and each batch stores only its incremental counts,
    dated by its latest poll. Counts are multiplied by ``daily_retention`` for each day that they are
    older than the latest counts: 1 disables decay, and lower values down-weight old topics. The method is
    streaming variational Bayes (Broderick et al., 2013).
    """

    def __init__(
        self,
        folder: Folder,
        annotator: Annotator,
        topics: GroupedTopics,
        daily_retention: float = 1.0,
    ):
        super().__init__(folder)
        self._annotator = annotator
        self._topics = topics
        self._daily_retention = daily_retention
        schema = "term string, day date, counts array<double>"
        self._counts = MergeTable(
            folder / "model", schema, lambda df: self._summed(df, lit(1), "term", "day")
        )

    def _summed(self, df: DataFrame, weight: Column, *keys: str) -> DataFrame:
        sums = (F.sum(col("counts")[topic] * weight) for topic in range(self._topics.k))
        return df.groupBy(*keys).agg(array(*sums).alias("counts"))

    @staticmethod
    def _as_one_corpus(df: DataFrame) -> DataFrame:
        return df.withColumn("corpus", lit("stream"))

    def model(
        self, before_batch: int | None = None, as_of: date | None = None
    ) -> DataFrame:
        """Return ``term, counts`` summed over all batches, or only those before ``before_batch``.

        Counts are decayed to ``as_of``, which defaults to the latest day in those batches.
        """
        counts_df = self._counts.read(before_batch)
        age_days = date_diff(
            lit(as_of or counts_df.agg(F.max("day")).first()[0]), "day"
        )
        return self._summed(
            counts_df, F.pow(self._daily_retention, greatest(age_days, lit(0))), "term"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("tweet", "polled_at").filter(col("tweet").isNotNull())

    def process(self, df: DataFrame, batch_id: int) -> None:
        (day,) = df.agg(day_of(F.max("polled_at"))).first()
        docs_df = self._as_one_corpus(self._annotator.with_content_words(spread(df)))
        corpora = Corpora(
            docs_df, min_shards=df.sparkSession.sparkContext.defaultParallelism
        )
        prior_df = self._as_one_corpus(self.model(batch_id, day))
        new_counts_df = self._topics.fit(
            corpora, prior_models=None if prior_df.isEmpty() else prior_df
        )
        self._counts.merge(new_counts_df.withColumn("day", lit(day)), batch_id)

    def top_words(self, n: int = TOP_WORDS) -> DataFrame:
        """Return the stored model's top ``n`` words per topic as ``topic, place, term, weight``."""
        return self._topics.top_words(self._as_one_corpus(self.model()), n).drop(
            "corpus", "n_terms"
        )
