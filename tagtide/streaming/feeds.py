"""Keyword feed jobs that register requested keywords and publish matching posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    explode,
    greatest,
    isnotnull,
    when,
)

from tagtide.functions.values import SECONDS_PER_DAY, add_seconds
from tagtide.functions.words import search_terms
from tagtide.operators import cursors, messages
from tagtide.operators.joins import semi_join_with_pushdown
from tagtide.operators.search import (
    FEED_LANGUAGE,
    FEED_START,
    Subscriptions,
    filter_posts,
)
from tagtide.operators.sightings import id_range, parse_bigint_columns
from tagtide.sources import schemas
from tagtide.sources.folders import Folder
from tagtide.sources.stores import AppendTable, MergeTable
from tagtide.sources.topics import Topic
from tagtide.staging import cached, materialize_with_size, spread
from tagtide.streaming.job import StreamJob
from tagtide.streaming.ordered import ROWS_PER_BATCH, OrderedJob

_DATED_POST_SCHEMA = f"{schemas.POLLED_POST_SCHEMA}, posted_at timestamp"


class Dispatcher(StreamJob):
    """Reads requests and registers each new keyword once, with its earliest request time.

    ``seed_keywords`` lists the keywords that are tracked without a request. Any that are missing from the
    registry are added in the first new batch of each run, with a null ``requested_at``.
    """

    def __init__(self, folder: Folder, seed_keywords: DataFrame | None = None):
        super().__init__(folder)
        self.registry = AppendTable(
            folder / "registry", "keyword string, requested_at timestamp"
        )
        self.rejects = AppendTable(folder / "rejects", schemas.REJECTED_MESSAGE_SCHEMA)
        self._known = None if seed_keywords is None else seed_keywords.select("keyword")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.register(batch_df, batch_id)

    def register(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Process one batch of request messages and return the newly registered keywords."""
        should_seed = (
            self._known is not None and batch_id not in self.registry.batches()
        )
        with cached(messages.decode_requests(requests)) as decoded:
            self.rejects.append(messages.filter_rejected(decoded), batch_id)
            candidates = messages.get_earliest_requests(decoded)
            if should_seed:
                by_keyword = candidates.unionByName(
                    self._known, allowMissingColumns=True
                ).groupBy("keyword")
                candidates = by_keyword.agg(
                    when(every(isnotnull("requested_at")), F.min("requested_at"))
                )
            new_keywords = self.registry.append_new(
                candidates.toDF("keyword", "requested_at"), ["keyword"], batch_id
            )
        if should_seed:
            self._known = None
        return new_keywords

    def lacks_known_keywords(self) -> bool:
        return (
            self._known is not None
            and not self._known.join(self.registry.read(), "keyword", "anti").isEmpty()
        )

    def started(self) -> DataFrame:
        """Return the keywords that were registered by a request."""
        return self.registry.read().filter(col("requested_at").isNotNull())


class _CursorPublisher:
    """Publishes candidates that are not late relative to their keyword's cursor, and persists the cursors.

    Cursors are stored in a table because per-key streaming state would skew all of a popular
    keyword's posts into one task. Each batch reads and writes only the cursors for its own keywords.
    """

    def __init__(self, folder: Folder, topic: Topic):
        self.topic = topic
        self.state = MergeTable(
            folder / "cursors", cursors.CURSOR_STATE_SCHEMA, cursors.furthest_state
        )

    def deliver(self, candidates: DataFrame, batch_id: int) -> None:
        with cached(candidates):
            previous_state = None
            if batch_id:
                previous_state = self.state.read(
                    batch_id,
                    lambda df: semi_join_with_pushdown(
                        df, candidates.select("keyword")
                    ),
                )
            polls = materialize_with_size(
                cursors.poll_cursors(candidates, previous_state)
            )
            on_time_posts = cursors.with_lateness(candidates, polls).filter(
                ~col("is_late")
            )
            self.topic.publish(
                messages.encode_deliveries(on_time_posts, "poll"), batch_id
            )
        self.state.merge(cursors.cursor_state(polls.rows), batch_id)


class Poller(OrderedJob):
    """Tracks the given keywords from their saved cursors, processing posts in ``polled_at`` order.

    ``cursors`` stores the cursors that have since advanced. The keywords may change between runs.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        keywords: DataFrame,
        saved_cursors: DataFrame,
        lang: str = FEED_LANGUAGE,
        start: str = FEED_START,
        rows_per_batch: int = ROWS_PER_BATCH,
    ):
        super().__init__(folder, _DATED_POST_SCHEMA, col("polled_at"), rows_per_batch)
        self._lang = lang
        initial_cursors = cursors.starting_cursors(keywords, saved_cursors, start)
        self._subscriptions = Subscriptions(
            initial_cursors.filter("is_followed").select("keyword", "since")
        )
        self._gate = _CursorPublisher(folder, topic)
        self.cursors = self._gate.state

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_posts(stream, self._lang)

    def process_range(
        self, batch_df: DataFrame, batch_id: int, history_filter: Column
    ) -> None:
        matches = self._subscriptions.match(
            spread(batch_df.withColumnRenamed("polled_at", "poll"))
        )
        self._gate.deliver(
            matches.filter(col("posted_at") >= col("since")).drop("since"), batch_id
        )


class KeywordFeed(OrderedJob):
    """The end-to-end feed over the :meth:`events` stream. Either source may run ahead of the other.

    A requested keyword is backfilled with all posts collected so far as one poll, timestamped at its request.
    With ``replay_history``, and for ``seed_keywords``, the history is replayed poll by poll instead, as if the
    keyword had always been tracked.

    Each post is tokenized once, when it is stored. Backfills look up posts in an inverted index
    of those terms, which is updated lazily when a new keyword needs it.
    """

    def __init__(
        self,
        folder: Folder,
        topic: Topic,
        seed_keywords: DataFrame | None = None,
        lang: str = FEED_LANGUAGE,
        start: str = FEED_START,
        rows_per_batch: int = ROWS_PER_BATCH,
        replay_history: bool = False,
    ):
        schema = f"{schemas.MESSAGE_SCHEMA}, {_DATED_POST_SCHEMA}, terms array<string>"
        super().__init__(
            folder, schema, coalesce("polled_at", "sent_at"), rows_per_batch
        )
        self._lang, self._start = lang, start
        self._poll = (
            col("polled_at")
            if replay_history
            else greatest("polled_at", "requested_at")
        )
        self._gate = _CursorPublisher(folder, topic)
        self._term_index = AppendTable(
            folder / "term_index", "term string, row_no bigint", sort_by="term"
        )
        self._subscriptions: Subscriptions | None = None
        self.dispatcher = Dispatcher(folder, seed_keywords)
        self.cursors = self._gate.state

    def events(self, requests: DataFrame, posts: DataFrame) -> DataFrame:
        """Union the request and post streams so that one checkpoint covers both."""
        return requests.unionByName(
            filter_posts(posts, self._lang, self._start), allowMissingColumns=True
        )

    def has_other_work(self) -> bool:
        return self.dispatcher.lacks_known_keywords()

    def to_store(self, batch_df: DataFrame) -> DataFrame:
        return spread(batch_df).withColumn("terms", search_terms(col("tweet")))

    def process_range(
        self, batch_df: DataFrame, batch_id: int, history_filter: Column
    ) -> None:
        requests = batch_df.filter(isnotnull("msg_id")).select(
            "msg_id", "sent_at", "payload"
        )
        new_keywords = self.dispatcher.register(requests, batch_id)
        new_subscriptions = (
            Subscriptions(new_keywords)
            if batch_id and not new_keywords.isEmpty()
            else None
        )
        # Clear the cached subscriptions during the batch so that a failure forces a reload from the registry.
        subscriptions, self._subscriptions = self._subscriptions, None
        if subscriptions is None:
            subscriptions = Subscriptions(self.dispatcher.registry.read())
        elif new_subscriptions:
            subscriptions.add(new_subscriptions)

        matches = subscriptions.match(self._posts(batch_df), "terms")
        if new_subscriptions:
            matches = matches.unionByName(
                self.history_of(new_subscriptions, history_filter)
            )
        self._gate.deliver(matches.withColumn("poll", self._poll), batch_id)
        self._subscriptions = subscriptions

    def history_of(self, keywords: Subscriptions, history_filter: Column) -> DataFrame:
        """Match keywords against stored posts that satisfy ``history_filter``, reading only those with an anchor term."""
        for batch_id in range(self._term_index.next_batch(), self.inbox.next_batch()):
            postings = self.inbox.read_batch(batch_id).select(
                explode("terms").alias("term"), "row_no"
            )
            self._term_index.append(postings, batch_id)
        candidate_keys = semi_join_with_pushdown(
            self._term_index.read_numbered(), keywords.anchors
        ).select("batch", "row_no")
        return keywords.match(
            self._posts(
                semi_join_with_pushdown(
                    self.inbox.read_numbered().filter(history_filter), candidate_keys
                )
            ),
            "terms",
        )

    @staticmethod
    def _posts(events: DataFrame) -> DataFrame:
        posts = events.filter(isnotnull("posted_at"))
        return posts.select(
            *schemas.PUBLISHED_COLUMNS, "polled_at", "posted_at", "terms"
        )


def filter_on_time_posts(posts: DataFrame, lateness_seconds: int) -> DataFrame:
    """Return the posts polled at most ``lateness_seconds`` after their ``posted_at``.

    The filter uses only each row's own timestamps. A watermark would depend on which rows landed
    in earlier batches, and one future-dated post would cause all subsequent posts to be dropped.
    """
    return posts.filter(
        col("polled_at") <= add_seconds(col("posted_at"), lateness_seconds)
    )


class LateTolerantFeed(OrderedJob):
    """Delivers each post once per keyword. Deduplicates by ID instead of using a cursor, so late posts are included."""

    def __init__(
        self,
        folder: Folder,
        keywords: DataFrame,
        lateness_seconds: int = SECONDS_PER_DAY,
        lang: str = FEED_LANGUAGE,
        start: str = FEED_START,
        rows_per_batch: int = ROWS_PER_BATCH,
    ):
        super().__init__(
            folder,
            "id bigint, tweet string, polled_at timestamp",
            col("polled_at"),
            rows_per_batch,
        )
        self._lateness_seconds = lateness_seconds
        self._lang = lang
        self._start = start
        self._subscriptions = Subscriptions(keywords.select("keyword"))
        self.feed = AppendTable(
            folder / "feed",
            "keyword string, id bigint, delivered_at timestamp",
            id_range(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = parse_bigint_columns(
            filter_on_time_posts(
                filter_posts(stream, self._lang, self._start), self._lateness_seconds
            ),
            "id",
        )
        return posts.filter(col("id").isNotNull()).select("id", "tweet", "polled_at")

    def process_range(
        self, batch_df: DataFrame, batch_id: int, history_filter: Column
    ) -> None:
        matches = self._subscriptions.match(spread(batch_df))
        earliest_matches = matches.groupBy("keyword", "id").agg(
            F.min("polled_at").alias("delivered_at")
        )
        self.feed.append_new(earliest_matches, ["keyword", "id"], batch_id)
