"""Hashtag and mention analysis: trends, co-occurrence groups, sentiment and influence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    unix_date,
)

from tagtide.functions.labels import label_counts
from tagtide.functions.values import day_of
from tagtide.functions.words import hashtags, mentions, reposted_handle
from tagtide.operators.annotation import PolarityScorer
from tagtide.operators.cooccurrence import Baskets
from tagtide.operators.graphs import connected_components, page_rank
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordering import top_per_group
from tagtide.operators.search import filter_posts
from tagtide.plans import sql
from tagtide.sources.tables import TableReader

_MENTIONS = f"""mentions AS (
    SELECT DISTINCT doc, lower(unnest(regexp_extract_all(tweet, '{sql.MENTION_PATTERN}')))[2:] AS handle FROM docs)"""


def _read_posts_containing(tables: TableReader, substring: str) -> DataFrame:
    return tables.spread("posts").filter(col("tweet").contains(substring))


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` hashtags by day-over-day increase in post count, as candidates to follow."""
    occurrences = filter_posts(
        _read_posts_containing(TableReader(spark, data_dir), "#")
    ).select(
        day_of(col("posted_at")).alias("day"),
        explode(hashtags(col("tweet"))).alias("hashtag"),
    )
    previous_day_window = (
        Window.partitionBy("hashtag").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    rising_hashtags = (
        occurrences.groupBy("day", "hashtag")
        .agg(count("*").alias("n_rows"))
        .withColumn(
            "n_before", coalesce(F.sum("n_rows").over(previous_day_window), lit(0))
        )
        .withColumn("rise", col("n_rows") - col("n_before"))
        .filter(col("rise") > 0)
    )
    top_hashtags = top_per_group(rising_hashtags, ["day"], [desc("rise"), "hashtag"], k)
    return top_hashtags.select("day", "place", "hashtag", "n_rows", "n_before", "rise")


TRENDING_HASHTAGS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.HASHTAGS_CTE},
daily AS (
    SELECT posted_at::DATE AS day, hashtag, count(*) AS n_rows
    FROM hashtags JOIN docs USING (doc) WHERE posted_at IS NOT NULL GROUP BY ALL),
changes AS (
    SELECT day, hashtag, n_rows, coalesce(earlier, 0) AS n_before, n_rows - n_before AS rise
    FROM daily LEFT JOIN (SELECT day + 1 AS day, hashtag, n_rows AS earlier FROM daily) USING (day, hashtag))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag)::INT AS place, * EXCLUDE (day)
FROM changes WHERE rise > 0 QUALIFY place <= 10"""


def hashtag_groups(
    spark: SparkSession, data_dir: str, min_rows: int = 2, one_in: int = 20
) -> DataFrame:
    """Group hashtags into connected components of the co-occurrence graph, to track a whole conversation.

    Two hashtags share an edge if they co-occur in at least ``min_rows`` posts and the Jaccard similarity
    of their post sets is at least ``1 / one_in``.
    """
    baskets = Baskets(
        _read_posts_containing(TableReader(spark, data_dir), "#"),
        hashtags(col("tweet")),
    )
    components = connected_components(baskets.connecting_links(min_rows, one_in))
    groups = lookup_join(
        components, components.groupBy("component").count(), ["component"]
    )
    return baskets.items.join(
        groups.withColumnRenamed("node", "item"), "item", "left"
    ).select(
        col("item").alias("hashtag"),
        "n_rows",
        coalesce("component", "item").alias("group_tag"),
        coalesce("count", lit(1)).alias("group_size"),
    )


HASHTAG_GROUPS_SQL = f"""
WITH RECURSIVE {sql.DOCS_CTE}, {sql.HASHTAGS_CTE},
uses AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS n_rows FROM hashtags),
links AS MATERIALIZED (
    SELECT a.hashtag, b.hashtag AS other FROM uses AS a JOIN uses AS b USING (doc)
    GROUP BY a.hashtag, b.hashtag, a.n_rows, b.n_rows
    HAVING count(*) >= 2 AND 20 * count(*) >= a.n_rows + b.n_rows - count(*)),
reach(hashtag, origin) AS (
    SELECT hashtag, hashtag FROM hashtags
    UNION SELECT other, origin FROM reach JOIN links USING (hashtag) WHERE origin < other)
SELECT hashtag, n_rows, min(origin) AS group_tag, count(*) OVER (PARTITION BY group_tag) AS group_size
FROM reach JOIN (SELECT DISTINCT hashtag, n_rows FROM uses) USING (hashtag) GROUP BY hashtag, n_rows"""


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and reposts per account, with a sentiment breakdown of those posts."""
    tables = TableReader(spark, data_dir)
    tweet = col("tweet")
    scored_posts = PolarityScorer(tables.read("polarity_terms")).transform(
        _read_posts_containing(tables, "@")
    )
    return (
        scored_posts.withColumn("reposted", reposted_handle(tweet))
        .withColumn("handle", explode(mentions(tweet)))
        .groupBy("handle")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("reposted") == col("handle")).alias("n_reposts"),
            *label_counts(col("label")),
        )
    )


MENTION_SENTIMENT_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.TOKENS_CTE}, {sql.SENTIMENT_SCORES_CTE}, {_MENTIONS}
SELECT handle, count(*) AS n_rows,
       count(*) FILTER (lower(regexp_extract(tweet, '^RT {sql.MENTION_PATTERN}')) = 'rt @' || handle) AS n_reposts,
       {sql.LABEL_COUNTS}
FROM mentions JOIN docs USING (doc) JOIN scores USING (doc) GROUP BY handle"""


def mention_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by PageRank over the directed graph of mentions and reposts."""
    raw_edges = _read_posts_containing(TableReader(spark, data_dir), "@").select(
        lower("username").alias("source"),
        explode(mentions(col("tweet"))).alias("target"),
    )
    edges = raw_edges.filter(col("source") != col("target")).distinct()
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "handle")
