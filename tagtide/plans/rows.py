"""Projection, filtering, casting, sorting and row numbering for the posts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, size

from tagtide.functions.values import format_time, timestamp_literal, parse_time
from tagtide.functions.words import tokens
from tagtide.operators import ordering
from tagtide.operators.cursors import cursor_after
from tagtide.operators.search import FEED_START
from tagtide.operators.sightings import parse_bigint_columns
from tagtide.plans import sql
from tagtide.sources.schemas import POST_COLUMNS
from tagtide.sources.tables import TableReader


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nine post columns from the collected rows."""
    return TableReader(spark, data_dir).read("posts").select(*POST_COLUMNS)


PROJECT_POSTS_SQL = f"SELECT {sql.POST_COLUMNS} FROM posts"


def filter_non_null(
    spark: SparkSession, data_dir: str, text_col: str = "tweet"
) -> DataFrame:
    """Return posts with non-null text, including empty strings."""
    return project_posts(spark, data_dir).filter(isnotnull(text_col))


FILTER_NON_NULL_SQL = f"{PROJECT_POSTS_SQL} WHERE tweet IS NOT NULL"


def cast_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast post ids to bigint; non-integer ids become null."""
    return parse_bigint_columns(project_posts(spark, data_dir), "id")


CAST_ID_SQL = (
    f"SELECT * REPLACE ({sql.parse_bigint('id')} AS id) FROM ({PROJECT_POSTS_SQL})"
)


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the posts by numeric id, nulls first; the other columns break ties."""
    return ordering.sort_rows(cast_id(spark, data_dir), POST_COLUMNS)


SORT_BY_ID_SQL = f"SELECT * FROM ({CAST_ID_SQL}) ORDER BY ALL NULLS FIRST"


def preview_rows(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Return the first ``n`` posts by id, without a full sort."""
    return sort_by_id(spark, data_dir).limit(n)


PREVIEW_ROWS_SQL = f"{SORT_BY_ID_SQL} LIMIT 4"


def parse_format_time(
    spark: SparkSession, data_dir: str, start: str = FEED_START
) -> DataFrame:
    """Return each post's parsed timestamp and the cursor for resuming a search after that post."""
    posted_at = parse_time(col("date"))
    next_since = format_time(
        greatest(cursor_after(posted_at), timestamp_literal(start))
    )
    posts = TableReader(spark, data_dir).read("posts")
    return posts.select(
        "id", "date", posted_at.alias("posted_at"), next_since.alias("next_since")
    )


PARSE_FORMAT_TIME_SQL = f"""
WITH {sql.DOCS_CTE}
SELECT id, date, posted_at, greatest(posted_at + INTERVAL 1 SECOND, {sql.START_TIMESTAMP})::VARCHAR AS next_since FROM docs"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to all posts in arrival order, starting at 1."""
    sort_cols = ["polled_at", "id", "tweet"]
    return ordering.number_rows(
        TableReader(spark, data_dir).read("posts").select(*sort_cols), sort_cols
    )


ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY polled_at, id NULLS FIRST, tweet NULLS FIRST) AS row_idx, polled_at, id, tweet
FROM posts"""


def join_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join post ids to separately computed token counts, using the sorted row index as the join key."""
    posts = TableReader(spark, data_dir).read("posts").filter(isnotnull("tweet"))
    ids = ordering.number_rows(
        posts.select("id", "tweet"), ["tweet", "id"], keep=["id"]
    )
    texts = ordering.number_rows(posts.select("tweet"), ["tweet"])
    return ids.join(texts.withColumn("n_tokens", size(tokens(col("tweet")))), "row_idx")


JOIN_BY_POSITION_SQL = f"""
SELECT row_number() OVER (ORDER BY tweet, id NULLS FIRST) AS row_idx, id, tweet,
       len({sql.tokens("tweet")})::INT AS n_tokens
FROM posts WHERE tweet IS NOT NULL"""
