"""Streaming jobs that read the input tables as file streams.

Each run processes the data added since the last run with the same ``work_dir`` and returns everything
the job has stored or published so far. To process a source continuously, start the job directly:
``job.start(topic.stream())``.

``request_topic`` and ``post_topic`` are addresses for :func:`~tagtide.sources.topics.open_topic`: a
directory, or ``kafka://servers/name``. If omitted, a job reads the table ``request_messages`` or
``post_messages`` and publishes to a directory in its ``work_dir``.

``files_per_batch`` limits the micro-batch size. The feeds depend on arrival order, so they first
stage all pending input and then process it in time order, about ``rows_per_batch`` rows at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions.values import SECONDS_PER_DAY
from tagtide.models.grouped_topics import GroupedTopics
from tagtide.models.topics import N_TOPICS, SEED
from tagtide.operators.annotation import Annotator, PolarityScorer
from tagtide.operators.messages import decode_deliveries
from tagtide.operators.search import FEED_LANGUAGE, FEED_START
from tagtide.plans.messaging import publish_requests
from tagtide.plans.sentiment import store_sentiment_model
from tagtide.sources.files import read_lines
from tagtide.sources.folders import resolve_job_folder
from tagtide.sources.schemas import PUBLISHED_COLUMNS
from tagtide.sources.tables import TableReader
from tagtide.sources.topics import FILES_PER_BATCH, open_topic
from tagtide.streaming import consumers, counters, feeds
from tagtide.streaming.ordered import ROWS_PER_BATCH
from tagtide.streaming.topic_refresh import TopicRefresh


def _messages(
    tables: TableReader, name: str, topic: str | None, files_per_batch: int
) -> DataFrame:
    if topic is None:
        return tables.stream(name, files_per_batch)
    return open_topic(tables.spark, topic, files_per_batch).stream()


def keyword_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rows_per_batch: int = ROWS_PER_BATCH,
    lang: str = FEED_LANGUAGE,
    start: str = FEED_START,
    request_topic: str | None = None,
    post_topic: str | None = None,
) -> DataFrame:
    """Run the feed end to end: consume requests, backfill new keywords and publish new matching posts."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "keyword_feed", work_dir)
    topic = open_topic(spark, post_topic or (folder / "post_topic").path)
    feed = feeds.KeywordFeed(
        folder,
        topic,
        tables.read_or_empty("keyword_registry"),
        lang,
        start,
        rows_per_batch,
    )
    requests = _messages(tables, "request_messages", request_topic, files_per_batch)
    feed.drain(feed.events(requests, tables.stream("posts", files_per_batch)))
    return decode_deliveries(topic.read())


def request_round_trip(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    keywords: tuple[str, ...] = ("#Varulo21", "#Varulo", "#Varulo21"),
    files_per_batch: int = FILES_PER_BATCH,
    rows_per_batch: int = ROWS_PER_BATCH,
    request_topic: str | None = None,
    post_topic: str | None = None,
) -> DataFrame:
    """Run a full client session: publish keyword requests, run the feed and consume its responses.

    The producer, feed and consumer share only the two topics. The feed starts without keywords
    and replays all posts for each requested keyword, one poll at a time.
    """
    folder = resolve_job_folder(spark, "request_round_trip", work_dir)
    request_topic = request_topic or (folder / "request_topic").path
    post_topic = post_topic or (folder / "post_topic").path
    publish_requests(spark, data_dir, keywords=keywords, request_topic=request_topic)

    requests, responses = (
        open_topic(spark, address, files_per_batch)
        for address in (request_topic, post_topic)
    )
    feed = feeds.KeywordFeed(
        folder / "feed", responses, rows_per_batch=rows_per_batch, replay_history=True
    )
    feed.drain(
        feed.events(
            requests.stream(),
            TableReader(spark, data_dir).stream("posts", files_per_batch),
        )
    )

    received_posts = consume_posts(
        spark, data_dir, folder.path, files_per_batch, post_topic=post_topic
    )
    return received_posts.select(*PUBLISHED_COLUMNS)


def dispatch_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    request_topic: str | None = None,
) -> DataFrame:
    """Consume the request stream and start a search for each unregistered keyword exactly once."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "dispatch_requests", work_dir)
    dispatcher = feeds.Dispatcher(folder, tables.read_or_empty("keyword_registry"))
    dispatcher.drain(
        _messages(tables, "request_messages", request_topic, files_per_batch)
    )
    return dispatcher.started().select("keyword")


def poll_keywords(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rows_per_batch: int = ROWS_PER_BATCH,
    lang: str = FEED_LANGUAGE,
    start: str = FEED_START,
    post_topic: str | None = None,
) -> DataFrame:
    """Poll each registered keyword with its own cursor, publishing only posts at or after that cursor."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "poll_keywords", work_dir)
    topic = open_topic(spark, post_topic or (folder / "post_topic").path)
    keywords = tables.read("keyword_registry")
    saved_cursors = tables.read("keyword_cursors")
    poller = feeds.Poller(
        folder, topic, keywords, saved_cursors, lang, start, rows_per_batch
    )
    poller.drain(tables.stream("posts", files_per_batch))
    return decode_deliveries(topic.read()).withColumnRenamed(
        "delivered_at", "polled_at"
    )


def stream_late_tolerant_feed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rows_per_batch: int = ROWS_PER_BATCH,
    lateness_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Deliver each matching post once per keyword, accepting late-arriving posts."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "stream_late_tolerant_feed", work_dir)
    keywords = tables.read("keyword_registry")
    job = feeds.LateTolerantFeed(
        folder, keywords, lateness_seconds, rows_per_batch=rows_per_batch
    )
    job.drain(tables.stream("posts", files_per_batch))
    return job.feed.read()


def consume_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    reader: str = "client",
    show_rows: int = 4,
    post_topic: str | None = None,
) -> DataFrame:
    """Consume the post topic from the beginning, then decode and show the rows; each reader tracks its own offset."""
    job = consumers.PostReader(
        resolve_job_folder(spark, "consume_posts", work_dir) / reader, show_rows
    )
    job.drain(
        _messages(
            TableReader(spark, data_dir), "post_messages", post_topic, files_per_batch
        )
    )
    return job.posts.read()


def stream_paced(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int | None = None,
    pause_seconds: float = 0.0,
    files_per_batch: int = FILES_PER_BATCH,
    post_topic: str | None = None,
) -> DataFrame:
    """Archive a backlog of post messages in batches of bounded size.

    ``batch_size`` defaults to a third of the topic's messages and may change when the job resumes.
    """
    job = consumers.PacedArchiver(resolve_job_folder(spark, "stream_paced", work_dir))
    job.drain(
        _messages(
            TableReader(spark, data_dir), "post_messages", post_topic, files_per_batch
        )
    )
    job.move(batch_size, pause_seconds)
    return job.archive.read_numbered().select(
        "msg_id", "sent_at", "payload", col("batch").alias("batch_no")
    )


def stream_text_lines(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write each incoming post's text as one line of plain text for line-based consumers."""
    job = consumers.LineWriter(resolve_job_folder(spark, "stream_text_lines", work_dir))
    job.drain(TableReader(spark, data_dir).stream("posts", files_per_batch))
    return read_lines(spark, job.lines.path)


def stream_clean_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    post_topic: str | None = None,
) -> DataFrame:
    """Decode and clean incoming posts from the post topic, and store them for analysis."""
    job = consumers.PostCleaner(
        resolve_job_folder(spark, "stream_clean_messages", work_dir)
    )
    job.drain(
        _messages(
            TableReader(spark, data_dir), "post_messages", post_topic, files_per_batch
        )
    )
    return job.cleaned.read()


def stream_upsert_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    post_topic: str | None = None,
) -> DataFrame:
    """Upsert each post's latest text and counts from the post topic into a table."""
    job = consumers.LatestPosts(
        resolve_job_folder(spark, "stream_upsert_posts", work_dir)
    )
    job.drain(
        _messages(
            TableReader(spark, data_dir), "post_messages", post_topic, files_per_batch
        )
    )
    return job.latest.read()


def stream_score_sentiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    post_topic: str | None = None,
) -> DataFrame:
    """Label incoming posts from the post topic with a saved sentiment model, trained on the first run only."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "stream_score_sentiment", work_dir)
    if not (folder / "model").versions():
        store_sentiment_model(tables, folder / "model")
    job = consumers.SentimentLabeller(folder, folder / "model")
    job.drain(_messages(tables, "post_messages", post_topic, files_per_batch))
    return job.labelled.read()


def stream_keyword_sentiment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    post_topic: str | None = None,
) -> DataFrame:
    """Maintain running hourly sentiment counts per keyword from the post topic."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "stream_keyword_sentiment", work_dir)
    scorer = PolarityScorer(tables.read("polarity_terms"))
    job = counters.KeywordSentimentCounter(
        folder, tables.read("keyword_registry"), scorer
    )
    job.drain(_messages(tables, "post_messages", post_topic, files_per_batch))
    return job.counts.read()


def stream_time_slices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count the posts in each keyword's feed in consecutive windows: five minutes first, then one minute each."""
    tables = TableReader(spark, data_dir)
    job = counters.TimeSliceCounter(
        resolve_job_folder(spark, "stream_time_slices", work_dir),
        tables.read("keyword_registry"),
    )
    job.drain(tables.stream("posts", files_per_batch))
    return job.slices.read()


def stream_hashtag_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate hashtag activity over one-hour windows that slide every fifteen minutes."""
    job = counters.HashtagWindowCounter(
        resolve_job_folder(spark, "stream_hashtag_windows", work_dir)
    )
    job.drain(TableReader(spark, data_dir).stream("posts", files_per_batch))
    return job.windows.read()


def stream_term_statistics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update word counts and inverse document frequencies without rereading earlier posts."""
    tables = TableReader(spark, data_dir)
    job = counters.TermCounter(
        resolve_job_folder(spark, "stream_term_statistics", work_dir),
        Annotator.from_tables(tables),
    )
    job.drain(tables.stream("posts", files_per_batch))
    return job.statistics()


def stream_topic_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    k: int = N_TOPICS,
    seed: int = SEED,
    daily_retention: float = 1.0,
) -> DataFrame:
    """Update a saved topic model as posts arrive, and return its top words."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "stream_topic_refresh", work_dir)
    annotator = Annotator.from_tables(tables, stop_lang=None)
    job = TopicRefresh(folder, annotator, GroupedTopics(k, seed=seed), daily_retention)
    job.drain(tables.stream("posts", files_per_batch))
    return job.top_words()
