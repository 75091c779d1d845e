"""Approximate statistics from mergeable sketches. Each task shuffles a fixed-size summary instead of its rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tagtide.functions.values import (
    MICROS_PER_SECOND,
    day_of,
    floor_div,
    micros_between,
)
from tagtide.operators.annotation import Lemmatizer, explode_ngrams
from tagtide.operators.search import Subscriptions, filter_posts
from tagtide.operators.sketches import distinct_sketch, frequent_items
from tagtide.sources.tables import TableReader


def _extract_ngram_occurrences(tables: TableReader, posts: DataFrame) -> DataFrame:
    return explode_ngrams(Lemmatizer(tables.read("lemmas")).transform(posts), "lemmas")


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors for each registered keyword."""
    tables = TableReader(spark, data_dir)
    matches = Subscriptions(tables.read("keyword_registry")).match(tables.documents())
    n_authors = hll_sketch_estimate(distinct_sketch(col("user_id_str")))
    return matches.groupBy("keyword").agg(
        count("*").alias("n_rows"), n_authors.alias("n_authors")
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find the most frequent 1- to 3-grams without keeping exact counts of rare terms."""
    tables = TableReader(spark, data_dir)
    return frequent_items(
        _extract_ngram_occurrences(tables, tables.documents()), "n", "term", one_in
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of 1- to 3-grams, to size the vocabulary."""
    tables = TableReader(spark, data_dir)
    ngrams = _extract_ngram_occurrences(
        tables,
        filter_posts(tables.documents()).withColumn("day", day_of(col("posted_at"))),
    )
    daily_sketches = ngrams.groupBy("day", "n").agg(
        count("*").alias("n_uses"), distinct_sketch(col("term")).alias("sketch")
    )
    cumulative_window = (
        Window.partitionBy("n")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_sketches.select(
        "day",
        "n",
        "n_uses",
        hll_sketch_estimate("sketch").alias("distinct_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )


def approx_arrival_lag(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily percentiles of the lag from posting to collection, to tune the allowed lateness.

    Lags are in whole seconds, and each percentile has a relative rank error of at most ``1 / accuracy``.
    """
    lag = floor_div(
        micros_between(col("posted_at"), col("polled_at")), MICROS_PER_SECOND
    )
    posts = filter_posts(TableReader(spark, data_dir).read("posts"))
    lags = posts.select(day_of(col("polled_at")).alias("day"), lag.alias("lag"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("lag", list(quantiles.values()), accuracy)
    return lags.groupBy("day").agg(
        count("*").alias("n_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("lag").alias("max_lag"),
    )
