"""Sentiment report for any table of posts, with row count validation."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_first,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tagtide.functions.cleaning import clean_text
from tagtide.functions.values import parse_unsigned_bigint
from tagtide.functions.words import tokens
from tagtide.operators.annotation import Annotator, PolarityScorer
from tagtide.operators.ordering import sort_rows
from tagtide.staging import materialize_with_metrics

log = logging.getLogger(__name__)


def audit_text(posts: DataFrame, text_col: str) -> DataFrame:
    """Return one row with the total, non-null and null counts of ``text_col``."""
    return posts.agg(
        count("*").alias("n_rows"),
        count(text_col).alias("n_text"),
        count_if(isnull(text_col)).alias("n_null"),
    )


class Classifier(Protocol):
    """Interface for a trained or pretrained model that labels raw text."""

    def classify(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add each text's ``label`` and its probability, ``confidence``."""


@dataclass(frozen=True)
class SentimentReport:
    """Report of each post's content word count, sentiment label and, for classifiers, ``confidence``.

    Results are computed per row, so duplicate or missing ids cannot drop or multiply rows.
    """

    annotator: Annotator
    scorer: PolarityScorer | Classifier

    def rows(
        self, posts: DataFrame, text_col: str = "tweet", clean: bool = False
    ) -> DataFrame:
        """Build the unsorted report. ``text_pipe_clean`` is the analysed text, cleaned only if ``clean`` is set."""
        texts = posts.withColumn(
            "text_pipe_clean", clean_text(col(text_col)) if clean else col(text_col)
        )
        tokenized = texts.withColumn("tokens", tokens(col("text_pipe_clean")))
        annotated = self.annotator.with_content_words(tokenized, "tokens")
        analysed = annotated.select(
            *tokenized.columns, array_size("words").alias("text_length")
        )
        if isinstance(self.scorer, PolarityScorer):
            labelled = self.scorer.transform(analysed, "tokens")
            extra_cols = []
        else:
            labelled = self.scorer.classify(analysed, "text_pipe_clean")
            extra_cols = ["confidence"]
        return labelled.select(
            parse_unsigned_bigint(col("id")).alias("id"),
            *("created_at", text_col, "nlikes", "nretweets", "text_pipe_clean"),
            "text_length",
            col("label").alias("sentiment_score"),
            *extra_cols,
        )

    def run(
        self,
        posts: DataFrame,
        text_col: str = "tweet",
        clean: bool = False,
        show_rows: int = 4,
    ) -> DataFrame:
        """Compute the report, check that it has one row per post, and return it sorted by id."""
        df = self.rows(posts, text_col, clean)
        # Materialize once so that the preview and the sort's sampling do not recompute the analysis.
        # Drop the duplicate raw text column until the end to avoid storing and sorting it.
        duplicate_cols = {} if clean else {"text_pipe_clean": col(text_col)}
        report, metrics = materialize_with_metrics(
            df.drop(*duplicate_cols), n_rows=count("*"), n_text=count(text_col)
        )
        n_posts = posts.count()
        log.info(
            "%d of %d rows have null text",
            metrics["n_rows"] - metrics["n_text"],
            n_posts,
        )
        if metrics["n_rows"] != n_posts:
            raise RuntimeError(
                f"the report has {metrics['n_rows']} rows for {n_posts} posts"
            )
        sorted_df = (
            sort_rows(report, [asc_nulls_first("id")])
            .withColumns(duplicate_cols)
            .select(df.columns)
        )
        if show_rows:
            sorted_df.show(show_rows)
        return sorted_df

    def stage_counts(self, posts: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Return ``stage, n_rows`` for the input, the analysed ids and texts, and the report output."""
        # count() would let Spark optimize away the report's work, so observe the row count during a noop write.
        observation = Observation()
        observed_df = self.rows(posts, text_col).observe(
            observation, count("*").alias("n_rows")
        )
        observed_df.write.format("noop").mode("overwrite").save()
        stages = {
            "input": count("*"),
            "id_index": count(when(isnotnull(text_col), struct("id"))),
            "clean_text": count(text_col),
            "output": lit(observation.get["n_rows"]).cast("bigint"),
        }
        counts = (
            struct(lit(stage).alias("stage"), n_rows.alias("n_rows"))
            for stage, n_rows in stages.items()
        )
        return posts.agg(array(*counts).alias("counts")).select(inline("counts"))
