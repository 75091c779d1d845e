"""Keyword search over posts: a filter for a single keyword, or one join for many."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    size,
    struct,
)

from tagtide.functions.values import (
    format_time,
    timestamp_literal,
    parse_time,
    parse_unsigned_bigint,
)
from tagtide.functions.words import contains_all, matches_keyword, search_terms
from tagtide.operators.joins import apply_bloom_filter, lookup_join, salted_join
from tagtide.staging import SizedDataFrame, materialize, materialize_with_size

# Feed defaults: the language and the earliest posting time.
FEED_LANGUAGE = "pt"
FEED_START = "2021-06-26 00:00:00"

_ADDITIONS_PER_CHECKPOINT = 16


def filter_posts(
    posts: DataFrame,
    lang: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Return the posts that pass the given filters and have a valid ``date``, parsed into ``posted_at``.

    ``since`` is inclusive and ``until`` exclusive, so adjacent ranges have no overlaps or gaps.
    """
    if lang is not None:
        posts = posts.filter(col("lang") == lang)
    # Well-formed date strings sort chronologically, and a string predicate is pushed down to the scan.
    if since is not None:
        posts = posts.filter(col("date") >= format_time(timestamp_literal(since)))
    if until is not None:
        posts = posts.filter(col("date") < format_time(timestamp_literal(until)))
    return posts.withColumn("posted_at", parse_time(col("date"))).filter(
        col("posted_at").isNotNull()
    )


def search(
    posts: DataFrame,
    keyword: str,
    lang: str | None = None,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Return the posts that pass :func:`filter_posts` and contain every term of the keyword."""
    return filter_posts(posts, lang, since, until).filter(
        matches_keyword(col("tweet"), lit(keyword))
    )


def newest_first(*tie_breakers: str) -> list[Column]:
    """Return the sort order for search results: time and numeric id descending, then ``tie_breakers``."""
    return [
        desc("date"),
        parse_unsigned_bigint(col("id")).desc_nulls_last(),
        *map(asc_nulls_first, tie_breakers),
    ]


class Subscriptions:
    """A reusable keyword index for matching against batches of posts.

    Each keyword is indexed by one of its terms, its *anchor*. Post terms are joined to the
    anchors, and only the resulting candidates are checked in full. The anchor is the term shared
    by the fewest keywords, which limits join fan-out on common terms. Keyword rows are
    deduplicated, and columns other than ``keyword`` are passed through to the matches.
    """

    def __init__(self, keywords: DataFrame):
        self._columns = keywords.columns
        self._n_additions = 0
        terms = keywords.withColumn("_anchor", explode(search_terms(col("keyword"))))
        shared_terms = (
            terms.groupBy("_anchor")
            .agg(count("*").alias("_uses"))
            .filter(col("_uses") > 1)
        )
        # On ties, prefer hashtags, handles and long words, which are the least likely to occur in a post.
        anchor_rank = struct(
            coalesce("_uses", lit(1)),
            ~col("_anchor").rlike("^[#@]"),
            -length("_anchor"),
            "_anchor",
        )
        self._index = materialize_with_size(
            lookup_join(terms, shared_terms, ["_anchor"], "left")
            .groupBy(*self._columns)
            .agg(F.min(anchor_rank)["_anchor"].alias("_anchor"))
            .withColumn("_wanted", search_terms(col("keyword")))
        )

    @property
    def anchors(self) -> DataFrame:
        """The anchors, in a ``term`` column. Every matching post contains at least one."""
        return self._index.rows.select(col("_anchor").alias("term"))

    def add(self, other: "Subscriptions") -> None:
        """Append keywords without reindexing the existing ones. The two sets must be disjoint."""
        current, incoming = self._index, other._index
        merged_df = current.rows.unionByName(incoming.rows)
        self._n_additions += 1
        if self._n_additions % _ADDITIONS_PER_CHECKPOINT:
            self._index = SizedDataFrame(
                merged_df,
                current.n_rows + incoming.n_rows,
                current.n_bytes + incoming.n_bytes,
                {},
            )
        else:
            self._index = materialize_with_size(merged_df.hint("rebalance"))

    def match(self, posts: DataFrame, terms_col: str | None = None) -> DataFrame:
        """Return one row per keyword and post whose ``tweet`` contains all the keyword's terms.

        ``terms_col`` names a column of precomputed search terms, which is dropped from the output.
        """
        terms = col(terms_col) if terms_col else search_terms(col("tweet"))
        if self._index.n_rows == 0:
            posts = posts.limit(0)
        join = (
            self._join_broadcast if self._index.fits_broadcast else self._join_shuffled
        )
        return join(posts, terms).select(
            *self._columns, *(name for name in posts.columns if name != terms_col)
        )

    @staticmethod
    def _has_all_wanted(terms: Column) -> Column:
        # Single-term keywords, the common case, are already fully matched by the anchor join.
        return (size("_wanted") == 1) | contains_all(terms, col("_wanted"))

    def _join_broadcast(self, posts: DataFrame, terms: Column) -> DataFrame:
        # A plain explode would make Spark recompute the terms just to filter out empty arrays.
        post_terms = posts.withColumn("_terms", terms).withColumn(
            "_anchor", explode_outer("_terms")
        )
        return post_terms.join(broadcast(self._index.rows), "_anchor").filter(
            self._has_all_wanted(col("_terms"))
        )

    def _join_shuffled(self, posts: DataFrame, terms: Column) -> DataFrame:
        # Most terms are not anchors. Filter them out in a single scan of the posts, before any shuffle.
        post_terms = posts.withColumn("_anchor", explode(terms))
        candidates = materialize(apply_bloom_filter(post_terms, self._index, "_anchor"))
        return salted_join(candidates, self._index.rows, ["_anchor"]).filter(
            self._has_all_wanted(terms)
        )
