"""Spelling correction that replaces rare words with much more frequent ones that are one edit away.

Words are never compared pairwise. Each candidate correction is indexed by itself and by every pattern with
one letter replaced by a wildcard, keeping only the most frequent word per pattern. Each unknown word
looks up its single-edit patterns. The cost is proportional to the total length of the distinct words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tagtide.functions.cleaning import squeeze_repeats, tidy_text
from tagtide.functions.words import tokens
from tagtide.operators.dictionary import Dictionary
from tagtide.operators.joins import lookup_join
from tagtide.staging import materialize

# Matches any single letter. Words contain only letters, so it never occurs in one.
_WILDCARD = "?"
_MIN_CORRECTABLE_LENGTH = 3
_MAX_PLAIN_PATTERN_LENGTH = 32


def tokenize_for_spelling(text: Column) -> Column:
    """Split the cleaned text into letter-only tokens, collapsing runs of a repeated letter to two."""
    return transform(tokens(tidy_text(text)), lambda word: squeeze_repeats(word))


def learn_corrections(
    documents: DataFrame, vocabulary: DataFrame, factor: int = 10
) -> DataFrame:
    """Return ``word, correction`` for the documents' ``words`` that are not in the one-column ``vocabulary``.

    The correction is the most frequent word one edit away, with ties broken lexicographically, provided
    it occurs at least ``factor`` times as often. An edit is an insertion, deletion, substitution or
    adjacent transposition. Words of one or two letters are not corrected.
    """
    counts = materialize(
        documents.select(explode("words").alias("word")).groupBy("word").count()
    )
    length = F.length("word")
    candidates = counts.filter(col("count") >= factor)
    unknown_words = counts.filter(length >= _MIN_CORRECTABLE_LENGTH).join(
        vocabulary.toDF("word"), "word", "left_anti"
    )

    def generate_patterns(
        words: DataFrame, other_words: DataFrame, *patterns: Column
    ) -> DataFrame:
        # Long words generate many patterns, so skip any word with no similar-length word on the other side of the join.
        sizes = other_words.select(
            explode(sequence(length - 1, length + 1)).alias("size")
        ).distinct()
        df = lookup_join(words.withColumn("size", length), sizes, ["size"], "left_semi")
        df = df.withColumn("place", explode(sequence(lit(0), length)))
        pattern = col("pattern")
        join_key = when(
            F.length(pattern) > _MAX_PLAIN_PATTERN_LENGTH, sha2(pattern, 256)
        ).otherwise(pattern)
        exploded_df = df.select(
            "word", "count", explode(array(*patterns)).alias("pattern")
        )
        return exploded_df.withColumn("pattern", join_key)

    def splice(n_letters: int, *letters: Column) -> Column:
        position = col("place")
        return concat(
            left("word", position), *letters, substr("word", position + n_letters + 1)
        )

    wildcard, (first, second) = lit(_WILDCARD), (
        substr("word", col("place") + n, lit(1)) for n in (1, 2)
    )
    index = generate_patterns(
        candidates,
        unknown_words,
        when(col("place") < length, splice(1, wildcard)).otherwise(col("word")),
    )
    best_per_pattern = index.groupBy("pattern").agg(
        F.min(struct((-col("count")).alias("rank"), "word")).alias("best")
    )
    edits = (
        splice(0, wildcard),
        splice(1),
        splice(1, wildcard),
        splice(2, second, first),
    )
    queries = generate_patterns(unknown_words, candidates, *edits)
    best_matches = (
        queries.join(best_per_pattern, "pattern")
        .groupBy("word", "count")
        .agg(F.min("best").alias("best"))
    )
    should_correct = (-col("best.rank") >= factor * col("count")) & (
        col("best.word") != col("word")
    )
    return best_matches.filter(should_correct).select(
        "word", col("best.word").alias("correction")
    )


def correct_words(documents: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to ``words`` in a single pass and count the replacements in ``n_corrected``."""
    corrected = Dictionary(materialize(corrections)).translate(
        documents, col("words"), "_corrections"
    )
    words = zip_with(
        "_corrections", "words", lambda correction, word: coalesce(correction, word)
    )
    n_corrected = array_size(array_compact("_corrections"))
    return corrected.withColumns({"words": words, "n_corrected": n_corrected}).drop(
        "_corrections"
    )
