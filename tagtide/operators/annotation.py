"""Dictionary-based text annotation: lemmas, stop words, n-grams, POS tags and sentiment polarity.

Each step appends array columns to its input DataFrame and preserves the existing columns, so results
never have to be joined back to the posts. A ``text_col`` holds either raw text or the output of
``tokens``, which lets several steps share one tokenization.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tagtide.functions.arrays import bind_once
from tagtide.functions.labels import label_of_score
from tagtide.functions.words import NGRAM_SEPARATOR, cumulative_ngrams, tokens
from tagtide.kernels.terms import words_and_ngrams
from tagtide.operators.dictionary import Dictionary
from tagtide.sources.folders import Folder
from tagtide.sources.tables import TableReader
from tagtide.staging import PYTHON_RESULT_KEY, materialize

DEFAULT_TAG = "NN"


def learn_tag_lexicon(tagged_words: DataFrame) -> DataFrame:
    """Return the most frequent tag and counts for each lowercased word, breaking ties by the smallest tag."""
    counts = (
        tagged_words.filter(col("tag").isNotNull())
        .groupBy(lower("word").alias("word"), "tag")
        .count()
    )
    return counts.groupBy("word").agg(
        F.min(struct(-col("count"), "tag"))["tag"].alias("tag"),
        F.max("count").alias("n_tag"),
        F.sum("count").alias("n_word"),
    )


def bundled_stop_words(spark: SparkSession, **languages: str) -> DataFrame:
    """Build a stop-word table from Spark's default lists. Pass languages as ``pt="portuguese"``."""
    words = [
        (word, code)
        for code, name in languages.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    return spark.createDataFrame(words, "word string, lang string")


def explode_ngrams(df: DataFrame, words_col: str, max_n: int = 3) -> DataFrame:
    """Return one row per n-gram of 1 to ``max_n`` words, as ``n`` and ``term``, without building full n-gram arrays."""
    ngrams = [col("_word")]
    for offset in range(1, max_n):
        ngrams.append(
            concat(
                ngrams[-1],
                lit(NGRAM_SEPARATOR),
                get(words_col, col("_position") + offset),
            )
        )
    return (
        df.select("*", posexplode_outer(words_col).alias("_position", "_word"))
        .select(*df.columns, posexplode(array(*ngrams)).alias("n", "term"))
        .filter(isnotnull("term"))
        .withColumn("n", col("n") + 1)
    )


def _tokens_of(df: DataFrame, text_col: str) -> Column:
    return (
        col(text_col)
        if isinstance(df.schema[text_col].dataType, ArrayType)
        else tokens(col(text_col))
    )


def _with_ngrams(df: DataFrame, min_n: int = 1, max_n: int = 3) -> DataFrame:
    ngrams = cumulative_ngrams(col("lemmas"), max_n, min_n)
    return df.withColumn("ngrams", ngrams).withColumn(
        "terms", concat("words", "ngrams")
    )


class Lemmatizer:
    """Lemmatizes text using a ``form, lemma`` lookup table. Unknown tokens are left unchanged."""

    def __init__(self, lemmas: DataFrame):
        self._lemmas = Dictionary(lemmas.select("form", "lemma"))

    def transform(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Add a ``lemmas`` array column."""
        return self._lemmas.translate(
            df, _tokens_of(df, text_col), "lemmas", default=lambda token: token
        )


class LexiconTagger:
    """Assigns POS tags using a ``word, tag`` lookup table. Unknown words are tagged as nouns."""

    def __init__(self, lexicon: DataFrame):
        self._tags = Dictionary(lexicon.select("word", "tag"))

    def transform(self, df: DataFrame, words_col: str = "lemmas") -> DataFrame:
        """Add a ``tags`` array column with one tag per word."""
        return self._tags.translate(
            df, col(words_col), "tags", default=lambda _: lit(DEFAULT_TAG)
        )


class StopWords:
    """Removes stop words listed in a ``word, lang`` table, for one language or for all if ``lang`` is ``None``."""

    def __init__(self, stop_words: DataFrame, lang: str | None = None):
        self._table = (
            stop_words if lang is None else stop_words.filter(col("lang") == lang)
        )

    @staticmethod
    def _in_language(lang: Column) -> Callable[[Column], Column]:
        return lambda word: concat(lang, lit("\0"), word)

    @cached_property
    def _words(self) -> Dictionary:
        return Dictionary.of_keys(self._table.select("word"))

    @cached_property
    def _words_by_language(self) -> Dictionary:
        return Dictionary.of_keys(
            self._table.select(self._in_language(col("lang"))(col("word")))
        )

    def remove(
        self,
        df: DataFrame,
        words_col: str,
        output_col: str,
        lang_col: str | None = None,
    ) -> DataFrame:
        """Add ``output_col`` with stop words removed. If ``lang_col`` is set, use only each row's own language."""
        if lang_col is None:
            return self._words.unknown(df, col(words_col), output_col)
        return self._words_by_language.unknown(
            df, col(words_col), output_col, key=self._in_language(col(lang_col))
        )


class Annotator:
    """Pipeline from raw text to terms. ``stop_lang`` selects the stop-word language; ``None`` uses all languages."""

    def __init__(
        self, lemmas: DataFrame, stop_words: DataFrame, stop_lang: str | None = "en"
    ):
        self._tables = {"lemmas": lemmas, "stop_words": stop_words}
        self._stop_lang = stop_lang
        self._lemmatizer = Lemmatizer(lemmas)
        self._stop_words = StopWords(stop_words, stop_lang)

    @classmethod
    def from_tables(
        cls, reader: TableReader, stop_lang: str | None = "en"
    ) -> "Annotator":
        return cls(reader.read("lemmas"), reader.read("stop_words"), stop_lang)

    @classmethod
    def load(cls, folder: Folder) -> "Annotator":
        return cls.from_tables(
            TableReader(folder.spark, folder.path), **folder.read_settings()
        )

    def save(self, folder: Folder) -> None:
        folder.write_settings({"stop_lang": self._stop_lang})
        for name, table in self._tables.items():
            table.write.parquet((folder / f"{name}.parquet").path)

    def with_content_words(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Add ``lemmas`` and ``words`` (the lemmas with stop words removed)."""
        return self._stop_words.remove(
            self._lemmatizer.transform(df, text_col), "lemmas", "words"
        )

    def with_terms(
        self, df: DataFrame, text_col: str = "tweet", min_n: int = 1, max_n: int = 3
    ) -> DataFrame:
        """Add ``lemmas``, ``words``, ``ngrams`` (over all lemmas) and ``terms`` (the words followed by the n-grams).

        With ``min_n=1``, a content word therefore appears twice in ``terms`` and a stop word once.
        """
        return _with_ngrams(self.with_content_words(df, text_col), min_n, max_n)

    def stored_terms(
        self, df: DataFrame, text_col: str = "tweet", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``keep`` columns and ``terms``, for jobs that make multiple passes over the data.

        The text is analyzed once and its lemmas are materialized. N-grams are much larger, so they are recomputed.
        """

        @arrow_udf("array<string>")
        def build_terms(words: pa.Array, lemmas: pa.Array) -> pa.Array:
            return words_and_ngrams(words, lemmas, NGRAM_SEPARATOR)

        lemmatized_df = materialize(
            self.with_content_words(df, text_col).select(*keep, "lemmas", "words")
        )
        return lemmatized_df.select(
            *keep,
            build_terms("words", "lemmas").alias(
                "terms", metadata={PYTHON_RESULT_KEY: True}
            ),
        )

    def annotate(
        self, df: DataFrame, tagger: LexiconTagger, text_col: str = "tweet"
    ) -> DataFrame:
        """Add the final annotation columns and drop the intermediate ones."""
        return tagger.transform(self.with_terms(df, text_col)).select(
            *df.columns,
            col("words").alias("finished_unigrams"),
            col("ngrams").alias("finished_ngrams"),
            col("tags").alias("finished_pos"),
            col("terms").alias("final"),
        )


class PolarityScorer:
    """Scores sentiment using a ``term, polarity, negator`` lexicon.

    Uses raw tokens, because lemmas would miss inflected entries and stop-word removal would drop negators.
    """

    def __init__(self, polarity_terms: DataFrame):
        self._terms = Dictionary(
            polarity_terms.select("term", struct("polarity", "negator"))
        )

    def transform(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Add ``score`` (the sum of polarities, with the sign flipped directly after a negator) and ``label``."""

        def sum_polarities(entries: Column) -> Column:
            polarities = F.transform(
                entries,
                lambda entry, i: when(
                    get(entries, i - 1).negator, -entry.polarity
                ).otherwise(entry.polarity),
            )
            return aggregate(
                polarities, lit(0).cast("bigint"), lambda acc, x: coalesce(acc + x, acc)
            )

        entries_df = self._terms.translate(df, _tokens_of(df, text_col), "_entries")
        scored_df = entries_df.withColumn(
            "score", bind_once(col("_entries"), sum_polarities)
        ).drop("_entries")
        return scored_df.withColumn("label", label_of_score(col("score")))

    def unlisted_words(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Return one row per text and distinct out-of-vocabulary ``term, sign``. The sign is -1 after a negator."""

        def group_by_sign(entries: Column) -> Column:
            def get_unknown_tokens(negated: bool) -> Column:
                def should_include(_: Column, i: Column) -> Column:
                    return get(entries, i).isNull() & (
                        get(entries, i - 1).negator.eqNullSafe(True) == negated
                    )

                return array_distinct(F.filter(tokens_col, should_include))

            return create_map(
                lit(1), get_unknown_tokens(False), lit(-1), get_unknown_tokens(True)
            )

        entries_df = self._terms.translate(df, col(tokens_col), "_entries")
        signed_df = entries_df.select(
            *df.columns,
            explode(bind_once(col("_entries"), group_by_sign)).alias("sign", "_terms"),
        )
        return signed_df.select(*df.columns, explode("_terms").alias("term"), "sign")
