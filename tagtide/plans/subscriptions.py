"""Batch jobs that maintain the keyword registry and the polling cursors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    zeroifnull,
)

from tagtide.functions.cleaning import is_blank
from tagtide.operators import cursors, messages
from tagtide.operators.search import (
    FEED_LANGUAGE,
    FEED_START,
    Subscriptions,
    filter_posts,
)
from tagtide.plans import sql
from tagtide.plans.search import RESULTS_PER_SEARCH
from tagtide.sources import schemas
from tagtide.sources.folders import resolve_job_folder
from tagtide.sources.stores import AppendTable, MergeTable
from tagtide.sources.tables import TableReader
from tagtide.sources.topics import FolderTopic
from tagtide.staging import materialize


def _read_first_requests(tables: TableReader) -> DataFrame:
    return messages.get_earliest_requests(
        messages.decode_requests(tables.read("request_messages"))
    )


def new_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested keywords that have no exact match in the registry, with their first request time."""
    tables = TableReader(spark, data_dir)
    return _read_first_requests(tables).join(
        tables.read("keyword_registry").distinct(), "keyword", "left_anti"
    )


def merge_registry(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge a backlog of requests into the stored keyword registry, inserting only new keywords."""

    def deduplicate_keywords(df: DataFrame) -> DataFrame:
        return df.groupBy("keyword").agg(
            bool_and("is_new").alias("is_new"),
            F.min("first_requested_at").alias("first_requested_at"),
        )

    tables = TableReader(spark, data_dir)
    schema = "keyword string, is_new boolean, first_requested_at timestamp"
    registry = MergeTable(
        resolve_job_folder(spark, "merge_registry", work_dir) / "registry",
        schema,
        deduplicate_keywords,
    )
    existing_keywords = tables.read_or_empty("keyword_registry").filter(
        ~is_blank(col("keyword"))
    )
    registry.merge(
        existing_keywords.selectExpr(
            "keyword", "false AS is_new", "NULL AS first_requested_at"
        )
    )
    first_requests = _read_first_requests(tables)
    registry.merge(
        first_requests.selectExpr(
            "keyword", "true AS is_new", "requested_at AS first_requested_at"
        )
    )
    return registry.read()


def backfill_new_keywords(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    lang: str = FEED_LANGUAGE,
    since: str = FEED_START,
) -> DataFrame:
    """For each newly requested keyword, publish the matching posts collected up to its first request.

    A write-ahead log records each batch's keywords before the batch is published to the topic,
    so a rerun completes an interrupted batch and otherwise backfills only keywords not seen before.
    """
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "backfill_new_keywords", work_dir)
    write_ahead_log = AppendTable(
        folder / "ledger", "keyword string, requested_at timestamp"
    )
    topic = FolderTopic(folder / "post_topic")
    posts = filter_posts(tables.spread("posts"), lang, since)
    write_ahead_log.append_new(new_keywords(spark, data_dir), ["keyword"])
    for batch_id in sorted(set(write_ahead_log.batches()) - set(topic.batches())):
        matches = Subscriptions(write_ahead_log.read_batch(batch_id)).match(posts)
        historical_matches = matches.filter(col("polled_at") <= col("requested_at"))
        topic.publish(
            messages.encode_deliveries(historical_matches, "requested_at"), batch_id
        )
    deliveries = messages.decode_deliveries(topic.read())
    return deliveries.select(
        "keyword", col("delivered_at").alias("requested_at"), "id", "date", "tweet"
    )


def advance_cursors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    lang: str = FEED_LANGUAGE,
    start: str = FEED_START,
) -> DataFrame:
    """Advance each keyword's stored cursor past its latest matching post, leaving it unchanged if none is new."""
    tables = TableReader(spark, data_dir)
    folder = resolve_job_folder(spark, "advance_cursors", work_dir)
    cursor_table = MergeTable(
        folder / "cursors",
        schemas.TABLE_SCHEMAS["keyword_cursors"],
        cursors.furthest_state,
    )
    saved_cursors = tables.read("keyword_cursors").unionByName(cursor_table.read())
    old_cursors = materialize(
        cursors.starting_cursors(
            tables.read("keyword_registry"), saved_cursors, start
        ).drop("is_followed")
    )
    new_match_stats = (
        Subscriptions(old_cursors)
        .match(filter_posts(tables.spread("posts"), lang))
        .filter(col("posted_at") >= col("since"))
        .groupBy("keyword")
        .agg(
            count("*").alias("n_rows"),
            cursors.cursor_after(F.max("posted_at")).alias("reach"),
        )
    )
    cursor_updates = materialize(
        old_cursors.join(new_match_stats, "keyword", "left").select(
            "keyword",
            col("since").alias("old_since"),
            greatest("since", "reach").alias("new_since"),
            zeroifnull("n_rows").alias("n_rows"),
        )
    )
    cursor_table.merge(cursor_updates.withColumnRenamed("new_since", "since"))
    return cursor_updates


ADVANCE_CURSORS_SQL = f"""
WITH {sql.DOCS_CTE},
keywords AS (
    SELECT keyword, coalesce(max(since), {sql.START_TIMESTAMP}) AS old_since
    FROM keyword_registry FULL JOIN keyword_cursors USING (keyword) GROUP BY ALL),
{sql.KEYWORD_MATCHES_CTE}
SELECT keywords.keyword, old_since,
       coalesce(max(posted_at) + INTERVAL 1 SECOND, old_since) AS new_since, count(doc) AS n_rows
FROM keywords LEFT JOIN matches ON matches.keyword = keywords.keyword AND lang = 'pt' AND posted_at >= old_since
GROUP BY keywords.keyword, old_since"""


def cursor_loss_audit(
    spark: SparkSession,
    data_dir: str,
    lang: str = FEED_LANGUAGE,
    since: str = FEED_START,
    poll_limit: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Count the posts per keyword that the timestamp cursor and a per-poll limit would drop."""
    tables = TableReader(spark, data_dir)
    matches = Subscriptions(tables.read("keyword_registry")).match(
        filter_posts(tables.spread("posts"), lang, since)
    )
    candidates = materialize(
        matches.select("keyword", col("polled_at").alias("poll"), "posted_at")
    )
    poll_counts = (
        cursors.with_lateness(candidates, cursors.poll_cursors(candidates))
        .groupBy("keyword", "poll")
        .agg(
            count_if("is_late").alias("n_late"),
            count_if(~col("is_late")).alias("n_in_time"),
        )
    )
    n_delivered = least("n_in_time", lit(poll_limit))
    return poll_counts.groupBy("keyword").agg(
        F.sum(col("n_late") + col("n_in_time")).alias("n_candidates"),
        F.sum("n_late").alias("n_late"),
        F.sum(col("n_in_time") - n_delivered).alias("n_cut"),
        F.sum(n_delivered).alias("n_delivered"),
    )


CURSOR_LOSS_AUDIT_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE},
flagged AS (
    SELECT keyword, polled_at, posted_at <= max(posted_at) OVER (
        PARTITION BY keyword ORDER BY polled_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_late
    FROM matches WHERE {sql.FEED_PREDICATE}),
polls AS (SELECT keyword, count(*) AS n, count(*) FILTER (is_late) AS late FROM flagged GROUP BY keyword, polled_at)
SELECT keyword, sum(n)::BIGINT AS n_candidates, sum(late)::BIGINT AS n_late,
       sum(greatest(n - late - 100, 0))::BIGINT AS n_cut, sum(least(n - late, 100))::BIGINT AS n_delivered
FROM polls GROUP BY keyword"""
