"""Searching the collected posts for a single keyword or for all registered keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagtide.functions.words import matches_keyword
from tagtide.operators.ordering import top_per_group
from tagtide.operators.search import (
    FEED_LANGUAGE,
    FEED_START,
    Subscriptions,
    filter_posts,
    newest_first,
    search,
)
from tagtide.plans import sql
from tagtide.sources import files
from tagtide.sources.folders import resolve_job_folder
from tagtide.sources.schemas import POST_COLUMNS
from tagtide.sources.tables import TableReader

KEYWORD = "#Varulo21"
UNTIL = "2021-06-27 00:00:00"
RESULTS_PER_SEARCH = 100

_HAS_KEYWORD = f"list_contains({sql.extract_search_terms('tweet')}, '#varulo21')"
_BEFORE_UNTIL = "posted_at < TIMESTAMP '2021-06-27 00:00:00'"


def _build_post_filter_sql(condition: str) -> str:
    return f"WITH {sql.DOCS_CTE} SELECT {sql.POST_COLUMNS} FROM docs WHERE {condition}"


def search_posts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    keyword: str = KEYWORD,
    lang: str = FEED_LANGUAGE,
    since: str = FEED_START,
    limit: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Find the latest posts for a keyword, language and start time, and write them as JSON Lines."""
    sort_cols = newest_first(*POST_COLUMNS)
    matches = search(
        TableReader(spark, data_dir).read("posts"), keyword, lang, since
    ).select(*POST_COLUMNS)
    results_folder = resolve_job_folder(spark, "search_posts", work_dir) / "results"
    saved_version = results_folder.add_version(
        lambda version: files.write_json(
            matches.orderBy(*sort_cols).limit(limit), version.path
        )
    )
    return files.read_json(spark, saved_version.path).orderBy(*sort_cols).limit(limit)


SEARCH_POSTS_SQL = f"""{_build_post_filter_sql(f"{_HAS_KEYWORD} AND {sql.FEED_PREDICATE}")}
ORDER BY posted_at DESC, {sql.parse_bigint("id")} DESC NULLS LAST,
         {sql.POST_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST
LIMIT 100"""


def search_time_range(
    spark: SparkSession,
    data_dir: str,
    keyword: str = KEYWORD,
    lang: str = FEED_LANGUAGE,
    since: str = FEED_START,
    until: str = UNTIL,
) -> DataFrame:
    """Return all posts for a keyword and language from ``since`` (inclusive) to ``until`` (exclusive)."""
    return search(
        TableReader(spark, data_dir).read("posts"), keyword, lang, since, until
    ).select(*POST_COLUMNS)


SEARCH_TIME_RANGE_SQL = _build_post_filter_sql(
    f"{_HAS_KEYWORD} AND {sql.FEED_PREDICATE} AND {_BEFORE_UNTIL}"
)


def filter_keyword(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return posts matching a keyword, regardless of language or whether their date is valid."""
    posts = TableReader(spark, data_dir).read("posts")
    return posts.filter(matches_keyword(col("tweet"), lit(keyword))).select(
        *POST_COLUMNS
    )


FILTER_KEYWORD_SQL = _build_post_filter_sql(_HAS_KEYWORD)


def filter_language(
    spark: SparkSession, data_dir: str, lang: str = FEED_LANGUAGE
) -> DataFrame:
    """Return posts in the given language."""
    return (
        TableReader(spark, data_dir)
        .read("posts")
        .filter(col("lang") == lang)
        .select(*POST_COLUMNS)
    )


FILTER_LANGUAGE_SQL = _build_post_filter_sql("lang = 'pt'")


def filter_since(
    spark: SparkSession, data_dir: str, since: str = FEED_START
) -> DataFrame:
    """Return posts created at or after ``since``."""
    return filter_posts(TableReader(spark, data_dir).read("posts"), since=since).select(
        *POST_COLUMNS
    )


FILTER_SINCE_SQL = _build_post_filter_sql(f"posted_at >= {sql.START_TIMESTAMP}")


def filter_until(spark: SparkSession, data_dir: str, until: str = UNTIL) -> DataFrame:
    """Return posts created before ``until``."""
    return filter_posts(TableReader(spark, data_dir).read("posts"), until=until).select(
        *POST_COLUMNS
    )


FILTER_UNTIL_SQL = _build_post_filter_sql(_BEFORE_UNTIL)


def match_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all posts against all registered keywords at once; a post appears once per matching keyword."""
    tables = TableReader(spark, data_dir)
    return Subscriptions(tables.read("keyword_registry")).match(
        tables.spread("posts").select("id", "date", "tweet")
    )


MATCH_SUBSCRIPTIONS_SQL = f"WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE} SELECT keyword, id, date, tweet FROM matches"


def latest_posts_per_keyword(
    spark: SparkSession,
    data_dir: str,
    lang: str = FEED_LANGUAGE,
    since: str = FEED_START,
    limit: int = RESULTS_PER_SEARCH,
) -> DataFrame:
    """Return the latest ``limit`` matching posts for each registered keyword."""
    tables = TableReader(spark, data_dir)
    matches = Subscriptions(tables.read("keyword_registry")).match(
        filter_posts(tables.spread("posts"), lang, since)
    )
    latest_posts = top_per_group(
        matches, ["keyword"], newest_first("id", "tweet"), limit
    )
    return latest_posts.select("keyword", "place", "id", "date", "tweet")


LATEST_POSTS_PER_KEYWORD_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE}
SELECT keyword,
       row_number() OVER (
           PARTITION BY keyword
           ORDER BY posted_at DESC, {sql.parse_bigint("id")} DESC NULLS LAST, id NULLS FIRST, tweet NULLS FIRST
       )::INT AS place,
       id, date, tweet
FROM matches WHERE {sql.FEED_PREDICATE} QUALIFY place <= 100"""
