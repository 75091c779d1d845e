"""Reports on registered keywords: sentiment, bursts, engagement, top terms, top authors and related hashtags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    signum,
    struct,
    timestamp_seconds,
    unix_seconds,
    zeroifnull,
)

from tagtide.functions.labels import label_counts
from tagtide.functions.values import SECONDS_PER_HOUR, day_of, floor_div, to_millionths
from tagtide.functions.words import hashtags, search_terms
from tagtide.operators.annotation import Annotator, PolarityScorer
from tagtide.operators.features import document_count, term_statistics, with_idf
from tagtide.operators.joins import lookup_join
from tagtide.operators.ordering import top_per_group
from tagtide.operators.search import Subscriptions, filter_posts
from tagtide.operators.sightings import (
    RECENCY_COLUMNS,
    latest_per_id,
    parse_bigint_columns,
)
from tagtide.plans import sql
from tagtide.sources.tables import TableReader
from tagtide.staging import materialize, materialize_with_metrics


def _match_keywords(tables: TableReader, posts: DataFrame) -> DataFrame:
    return Subscriptions(tables.read("keyword_registry")).match(posts)


def _count_posts_by_text(tables: TableReader) -> DataFrame:
    """Return each distinct ``tweet`` with its ``count``, so duplicate texts are matched and exploded only once."""
    return tables.read("posts").filter(isnotnull("tweet")).groupBy("tweet").count()


def keyword_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment by registered keyword and day."""
    tables = TableReader(spark, data_dir)
    scored_posts = PolarityScorer(tables.read("polarity_terms")).transform(
        filter_posts(tables.documents())
    )
    return (
        _match_keywords(
            tables,
            scored_posts.select(
                "tweet", "score", "label", day_of(col("posted_at")).alias("day")
            ),
        )
        .groupBy("keyword", "day")
        .agg(*label_counts(col("label")), avg(signum("score")).alias("net_sentiment"))
    )


KEYWORD_SENTIMENT_DAILY_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE}, {sql.TOKENS_CTE}, {sql.SENTIMENT_SCORES_CTE}
SELECT keyword, posted_at::DATE AS day, {sql.LABEL_COUNTS}, (n_positive - n_negative) / count(*) AS net_sentiment
FROM matches JOIN scores USING (doc) WHERE posted_at IS NOT NULL GROUP BY keyword, day"""


def keyword_bursts(
    spark: SparkSession,
    data_dir: str,
    factor: int = 3,
    min_rows: int = 5,
    baseline_hours: int = 24,
) -> DataFrame:
    """Detect bursts in each registered keyword's hourly post volume against a rolling baseline.

    An hour is flagged if it has at least ``min_rows`` posts and at least ``factor`` times the hourly average
    of the preceding ``baseline_hours``. Consecutive flagged hours form one burst. Volume before the first
    poll is unknown, so hours whose baseline window starts before that poll are excluded.
    """
    tables = TableReader(spark, data_dir)
    first_polled_at = tables.read("posts").agg(F.min("polled_at")).scalar()
    hour = floor_div(unix_seconds("posted_at"), SECONDS_PER_HOUR)
    hourly_counts = (
        _match_keywords(tables, filter_posts(tables.documents()))
        .groupBy("keyword", hour.alias("hour"))
        .count()
    )
    # Window partitions hold at most one row per hour, regardless of a keyword's post volume.
    keyword_window = Window.partitionBy("keyword").orderBy("hour")
    baseline_count = zeroifnull(
        F.sum("count").over(keyword_window.rangeBetween(-baseline_hours, -1))
    )
    return (
        hourly_counts.withColumn("n_before", baseline_count)
        .filter(
            timestamp_seconds((col("hour") - baseline_hours) * SECONDS_PER_HOUR)
            >= first_polled_at
        )
        .filter(
            (col("count") >= min_rows)
            & (col("count") * baseline_hours >= col("n_before") * factor)
        )
        .withColumn("burst", col("hour") - row_number().over(keyword_window))
        .groupBy("keyword", "burst")
        .agg(
            timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR).alias("burst_start"),
            count("*").alias("n_hours"),
            F.sum("count").alias("n_rows"),
            F.max("count").alias("peak_per_hour"),
            (min_by("n_before", "hour") / baseline_hours).alias("usual_per_hour"),
        )
        .drop("burst")
    )


KEYWORD_BURSTS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE},
hourly AS (
    SELECT keyword, date_trunc('hour', posted_at) AS hour, count(*) AS n
    FROM matches WHERE posted_at IS NOT NULL GROUP BY ALL),
busy AS (
    SELECT *, (SELECT coalesce(sum(n), 0) FROM hourly AS past WHERE past.keyword = this.keyword
               AND past.hour < this.hour AND past.hour >= this.hour - INTERVAL 24 HOUR) AS n_before
    FROM hourly AS this
    WHERE n >= 5 AND 24 * n >= 3 * n_before AND hour - INTERVAL 24 HOUR >= (SELECT min(polled_at) FROM posts)),
starts AS (
    SELECT keyword, hour AS burst_start
    FROM busy ANTI JOIN (SELECT keyword, hour + INTERVAL 1 HOUR AS hour FROM busy) USING (keyword, hour))
SELECT busy.keyword, burst_start, count(*) AS n_hours, sum(n)::BIGINT AS n_rows, max(n) AS peak_per_hour,
       first(n_before ORDER BY hour) / 24 AS usual_per_hour
FROM busy ASOF JOIN starts ON starts.keyword = busy.keyword AND hour >= burst_start GROUP BY ALL"""


def keyword_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, likes and reposts per registered keyword, deduplicating posts to their latest snapshot."""
    tables = TableReader(spark, data_dir)
    snapshots = parse_bigint_columns(
        tables.read("posts"), "id", "nlikes", "nretweets"
    ).filter(isnotnull("id"))
    totals = (
        _match_keywords(tables, latest_per_id(snapshots, *RECENCY_COLUMNS))
        .groupBy("keyword")
        .agg(
            count("*").alias("n_posts"),
            F.sum("nlikes").alias("total_likes"),
            F.sum("nretweets").alias("total_retweets"),
            F.max(struct("nlikes", "id"))["id"].alias("top_id"),
        )
    )
    keywords = tables.read("keyword_registry").distinct()
    return keywords.join(totals, "keyword", "left").fillna(
        0, ["n_posts", "total_likes", "total_retweets"]
    )


KEYWORD_ENGAGEMENT_SQL = f"""
WITH docs AS (
    SELECT {sql.parse_bigint("id")} AS doc, {sql.parse_bigint("nlikes")} AS likes, {sql.parse_bigint("nretweets")} AS retweets, tweet
    FROM posts WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doc ORDER BY polled_at DESC, likes DESC, retweets DESC, tweet DESC, username DESC) = 1),
{sql.REGISTRY_MATCHES_CTE}
SELECT keyword, count(doc) AS n_posts, coalesce(sum(likes), 0)::BIGINT AS total_likes,
       coalesce(sum(retweets), 0)::BIGINT AS total_retweets, first(doc ORDER BY likes DESC, doc DESC) AS top_id
FROM keywords LEFT JOIN matches USING (keyword) GROUP BY keyword"""


def keyword_top_terms(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the top ``k`` content words by TF-IDF in the posts matching each registered keyword."""
    tables = TableReader(spark, data_dir)
    annotator = Annotator.from_tables(tables, stop_lang=None)
    documents, distinct_texts = map(
        annotator.with_content_words, (tables.documents(), _count_posts_by_text(tables))
    )
    term_stats, metrics = materialize_with_metrics(
        term_statistics(documents, "words"), n_documents=document_count()
    )
    term_idf = with_idf(term_stats, metrics["n_documents"]).select("term", "idf")
    occurrences = _match_keywords(tables, distinct_texts).select(
        "keyword", "count", explode_outer("words").alias("term")
    )
    term_counts = occurrences.groupBy("keyword", "term").agg(F.sum("count").alias("tf"))
    weighted_terms = lookup_join(term_counts, term_idf, ["term"]).withColumn(
        "weight", col("tf") * col("idf")
    )
    top_terms = top_per_group(
        weighted_terms, ["keyword"], [to_millionths(col("weight")).desc(), "term"], k
    )
    return top_terms.select("keyword", "place", "term", "tf", "weight")


KEYWORD_TOP_TERMS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE}, {sql.WORDS_CTE},
content AS (SELECT doc, word AS term FROM words ANTI JOIN stop_words USING (word)),
rarity AS (
    SELECT term, ln((SELECT count(tweet) + 1 FROM posts) / (count(DISTINCT doc) + 1)) AS idf
    FROM content GROUP BY term),
counts AS (SELECT keyword, term, count(*) AS tf FROM found JOIN content USING (doc) GROUP BY ALL)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY round(tf * idf, 6) DESC, term)::INT AS place,
       term, tf, tf * idf AS weight
FROM counts JOIN rarity USING (term) QUALIFY place <= 15"""


def keyword_top_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` authors by post count for each registered keyword, with their share of its posts."""
    tables = TableReader(spark, data_dir)
    posts = parse_bigint_columns(tables.documents(), "id").dropna(
        subset=["id", "user_id_str"]
    )
    author_counts = materialize(
        _match_keywords(tables, posts)
        .groupBy("keyword", "user_id_str")
        .agg(count_distinct("id").alias("n_posts"))
    )
    totals = author_counts.groupBy("keyword").agg(F.sum("n_posts").alias("total"))
    top_authors = top_per_group(
        author_counts, ["keyword"], [desc("n_posts"), "user_id_str"], k
    ).join(totals, "keyword")
    return top_authors.selectExpr(
        "keyword", "place", "user_id_str", "n_posts", "n_posts / total AS share"
    )


KEYWORD_TOP_AUTHORS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE},
authors AS (
    SELECT keyword, user_id_str, count(DISTINCT {sql.parse_bigint("id")}) AS n_posts
    FROM matches WHERE user_id_str IS NOT NULL GROUP BY ALL HAVING n_posts > 0)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n_posts DESC, user_id_str)::INT AS place,
       user_id_str, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY keyword) AS share
FROM authors QUALIFY place <= 10"""


def related_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` hashtags that co-occur most often with each registered keyword, as candidates to follow."""
    tables = TableReader(spark, data_dir)
    posts = tables.documents()
    tags = hashtags(col("tweet"))
    # Append a null hashtag as a sentinel so the same aggregation also yields each keyword's total.
    tagged_texts = _count_posts_by_text(tables).withColumn(
        "hashtags", array_append(tags, lit(None).cast("string"))
    )
    pairs = _match_keywords(tables, tagged_texts).select(
        "keyword", "count", explode_outer("hashtags").alias("hashtag")
    )
    pair_counts = materialize(
        pairs.groupBy("keyword", "hashtag").agg(F.sum("count").alias("n_both"))
    )
    keyword_counts = pair_counts.filter(isnull("hashtag")).select(
        "keyword", col("n_both").alias("n_keyword")
    )
    hashtag_counts = (
        posts.select(explode(tags).alias("hashtag"))
        .groupBy("hashtag")
        .agg(count("*").alias("n_hashtag"))
    )

    candidates = pair_counts.filter(
        ~array_contains(search_terms(col("keyword")), col("hashtag"))
    )
    top_hashtags = top_per_group(
        candidates, ["keyword"], [desc("n_both"), "hashtag"], k
    ).join(keyword_counts, "keyword")
    jaccard = col("n_both") / (col("n_keyword") + col("n_hashtag") - col("n_both"))
    return lookup_join(top_hashtags, hashtag_counts, ["hashtag"]).select(
        "keyword", "place", "hashtag", "n_both", jaccard.alias("overlap")
    )


RELATED_HASHTAGS_SQL = f"""
WITH {sql.DOCS_CTE}, {sql.REGISTRY_MATCHES_CTE}, {sql.HASHTAGS_CTE},
together AS (
    SELECT keyword, hashtag, count(*) AS n_both
    FROM found JOIN hashtags USING (doc)
    ANTI JOIN (SELECT keyword, term AS hashtag FROM wanted) USING (keyword, hashtag)
    GROUP BY ALL)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY n_both DESC, hashtag)::INT AS place,
       hashtag, n_both, n_both / (n_keyword + n_hashtag - n_both) AS overlap
FROM together
JOIN (SELECT keyword, count(*) AS n_keyword FROM found GROUP BY ALL) USING (keyword)
JOIN (SELECT hashtag, count(*) AS n_hashtag FROM hashtags GROUP BY ALL) USING (hashtag)
QUALIFY place <= 10"""
