"""Streaming counts. Each micro-batch is aggregated to partial counts, which are merged into a stored table.

The table is the only state. Each batch writes only its own counts, and no watermark drops late-arriving rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sha2,
    struct,
    to_json,
    unhex,
    unix_date,
    window,
)

from tagtide.functions.values import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_of,
    floor_time,
    timestamp_literal,
    time_slice,
)
from tagtide.functions.words import hashtags
from tagtide.operators.annotation import Annotator, PolarityScorer
from tagtide.operators.features import document_count, term_statistics, with_idf
from tagtide.operators.search import (
    FEED_LANGUAGE,
    FEED_START,
    Subscriptions,
    filter_posts,
)
from tagtide.sources.folders import Folder
from tagtide.sources.stores import AppendTable, MergeTable
from tagtide.staging import spread
from tagtide.streaming.consumers import PostConsumer
from tagtide.streaming.feeds import filter_on_time_posts
from tagtide.streaming.job import StreamJob


def _sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class TimeSliceCounter(StreamJob):
    """Counts posts per keyword in consecutive event-time windows, beginning at ``start``."""

    SCHEMA = "keyword string, slice_start timestamp, slice_end timestamp, n_rows bigint, newest timestamp"

    def __init__(
        self,
        folder: Folder,
        keywords: DataFrame,
        first_slice_seconds: int = 300,
        slice_seconds: int = 60,
        lang: str = FEED_LANGUAGE,
        start: str = FEED_START,
    ):
        super().__init__(folder)
        self._lang, self._start = lang, start
        self._slice = time_slice(
            col("posted_at"),
            timestamp_literal(start),
            first_slice_seconds,
            slice_seconds,
        )
        self._subscriptions = Subscriptions(keywords.select("keyword"))
        self.slices = MergeTable(folder / "slices", self.SCHEMA, self._combined)

    @staticmethod
    def _combined(slices: DataFrame) -> DataFrame:
        return slices.groupBy("keyword", "slice_start", "slice_end").agg(
            F.sum("n_rows").alias("n_rows"), F.max("newest").alias("newest")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_posts(stream, self._lang, self._start).select(
            "tweet", "posted_at", self._slice.alias("slice")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = self._subscriptions.match(spread(batch_df)).selectExpr(
            "keyword",
            "slice.start AS slice_start",
            "slice.end AS slice_end",
            "1 AS n_rows",
            "posted_at AS newest",
        )
        self.slices.merge(increments, batch_id)


class HashtagWindowCounter(StreamJob):
    """Counts posts per hashtag in sliding event-time windows."""

    SCHEMA = "hashtag string, window_start timestamp, n_rows bigint"

    def __init__(
        self,
        folder: Folder,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
        lateness_seconds: int = SECONDS_PER_DAY,
    ):
        super().__init__(folder)
        self._window = window("posted_at", window_duration, slide_duration)
        self._lateness_seconds = lateness_seconds
        self.windows = MergeTable(
            folder / "windows", self.SCHEMA, _sum_by_keys("hashtag", "window_start")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_on_time_posts(
            filter_posts(stream), self._lateness_seconds
        ).select("tweet", "posted_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hashtags_df = spread(batch_df).select(
            "posted_at", explode(hashtags(col("tweet"))).alias("hashtag")
        )
        counts = hashtags_df.groupBy("hashtag", self._window).agg(
            count("*").alias("n_rows")
        )
        self.windows.merge(
            counts.withColumn("window_start", col("window.start")), batch_id
        )


class TermCounter(StreamJob):
    """Maintains term and document frequencies for all content words."""

    def __init__(self, folder: Folder, annotator: Annotator):
        super().__init__(folder)
        self._annotator = annotator
        self._terms = MergeTable(
            folder / "terms", "term string, tf bigint, df bigint", _sum_by_keys("term")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("tweet").filter(col("tweet").isNotNull())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._terms.merge(
            term_statistics(
                self._annotator.with_content_words(spread(batch_df)), "words"
            ),
            batch_id,
        )

    def statistics(self) -> DataFrame:
        """Return ``term, tf, df, idf`` as of the last merged batch. ``idf`` changes with every batch, so it is not stored."""
        totals = self._terms.read()
        return with_idf(totals, totals.agg(document_count()).first()[0])


class KeywordSentimentCounter(PostConsumer):
    """Counts sentiment labels per keyword and hour, deduplicating republished posts."""

    MEMBERS = ("id", "date", "tweet")
    KEYS = ("keyword", "hour_start", "label")
    SCHEMA = "keyword string, hour_start timestamp, label string, n_posts bigint"

    def __init__(self, folder: Folder, keywords: DataFrame, scorer: PolarityScorer):
        super().__init__(folder)
        self._scorer = scorer
        self._subscriptions = Subscriptions(keywords.select("keyword"))
        day = unix_date(day_of(col("hour_start")))
        self._seen = AppendTable(
            folder / "seen", "digest binary, hour_start timestamp, tweet string", day
        )
        self.counts = MergeTable(
            folder / "counts", self.SCHEMA, _sum_by_keys(*self.KEYS)
        )

    def consume(self, posts: DataFrame, batch_id: int) -> None:
        digest = unhex(sha2(to_json(struct(*self.MEMBERS)), 256))
        hour = floor_time(col("posted_at"), SECONDS_PER_HOUR)
        distinct_posts = (
            filter_posts(posts)
            .select(digest.alias("digest"), hour.alias("hour_start"), "tweet")
            .distinct()
        )
        new_posts = self._seen.append_new(distinct_posts, ["digest"], batch_id)
        matches = self._subscriptions.match(self._scorer.transform(spread(new_posts)))
        self.counts.merge(
            matches.groupBy(*self.KEYS).agg(count("*").alias("n_posts")), batch_id
        )
