"""Tokenization and term extraction for search and text analysis."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    array_remove,
    array_size,
    coalesce,
    concat,
    contains,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    substring,
    transform,
)

from tagtide.functions.arrays import bind_once
from tagtide.functions.cleaning import MENTION

SEARCH_TERM = r"[#@]?[\p{L}\p{N}_]+"
HASHTAG = r"#[\p{L}\p{N}_]+"
WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}']*"
NGRAM_SEPARATOR = "_"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def search_terms(text: Column) -> Column:
    """Extract distinct lowercase search terms; ``#a``, ``@a`` and ``a`` are different terms."""
    return array_distinct(_extract_matches(lower(text), SEARCH_TERM))


def contains_all(terms: Column, required_terms: Column) -> Column:
    """Check whether ``terms`` contains every element of ``required_terms``."""
    return array_size(array_except(required_terms, terms)) == 0


def matches_keyword(text: Column, keyword: Column) -> Column:
    """Check whether the text contains all of a keyword's search terms. A keyword with no terms matches nothing."""
    keyword_terms = search_terms(keyword)
    # A cheap substring prefilter rules out most rows before their terms are extracted.
    is_candidate = contains(lower(text), array_min(keyword_terms))
    return coalesce(
        is_candidate & contains_all(search_terms(text), keyword_terms), lit(False)
    )


def hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags, including the ``#`` prefix."""
    return array_distinct(_extract_matches(lower(text), HASHTAG))


def _mention_to_handle(mention: Column) -> Column:
    return lower(substr(mention, lit(2)))


def mentions(text: Column) -> Column:
    """Extract the distinct mentioned handles, lowercased and without the ``@`` prefix."""
    return array_distinct(
        transform(_extract_matches(text, MENTION), _mention_to_handle)
    )


def reposted_handle(text: Column) -> Column:
    """Extract the handle from a leading ``RT @name``; return an empty string if the text is not a repost."""
    return _mention_to_handle(regexp_extract(text, rf"\ART ({MENTION})", 1))


def tokenize(text: Column, pattern: str = r"\S+") -> Column:
    """Extract raw tokens matching ``pattern``. The default splits on ASCII whitespace."""
    return _extract_matches(text, pattern)


def normalize(raw_tokens: Column) -> Column:
    """Lowercase each token, remove non-letter characters and drop empty tokens."""
    normalized = transform(
        raw_tokens, lambda token: regexp_replace(lower(token), r"\P{L}", "")
    )
    return array_remove(normalized, "")


def tokens(text: Column) -> Column:
    """Compute ``normalize(tokenize(text))`` on the whole text instead of token by token."""
    return array_remove(
        split(regexp_replace(lower(text), r"[^\p{L}\s]", ""), r"\s"), ""
    )


def ngrams(words: Column, n: int) -> Column:
    """Return all n-grams of ``n`` words, joined by ``_`` and ordered by position."""
    return cumulative_ngrams(words, n, n)


def cumulative_ngrams(words: Column, max_n: int = 3, min_n: int = 1) -> Column:
    """Return all n-grams of ``min_n`` to ``max_n`` words, ordered by length and then position."""

    def extend_ngrams(n: int, grams: Column, bound_words: Column) -> Column:
        """Return the ``n``-grams in ``grams`` and all longer ones, building each length from the previous."""
        if n == max_n:
            return grams
        next_words = F.slice(bound_words, n + 1, array_size(bound_words))
        extended = transform(
            next_words,
            lambda word, i: concat(get(grams, i), lit(NGRAM_SEPARATOR), word),
        )
        longer_grams = bind_once(
            extended, lambda next_grams: extend_ngrams(n + 1, next_grams, bound_words)
        )
        return concat(grams, longer_grams) if n >= min_n else longer_grams

    return bind_once(
        words, lambda bound_words: extend_ngrams(1, bound_words, bound_words)
    )


def noun_phrases(words: Column, pos_tags: Column, max_n: int = 3) -> Column:
    """Extract n-grams of 2 to ``max_n`` words that contain only nouns and adjectives and end in a noun."""

    def extract_phrases(bound_tags: Column, n: int) -> Column:
        def is_noun_phrase(_: Column, i: Column) -> Column:
            is_match = get(bound_tags, i + n - 1).startswith("NN")
            for k in range(n - 1):
                is_match &= substring(get(bound_tags, i + k), 1, 2).isin("NN", "JJ")
            return is_match

        return F.filter(ngrams(words, n), is_noun_phrase)

    return bind_once(
        pos_tags,
        lambda bound: concat(*(extract_phrases(bound, n) for n in range(2, max_n + 1))),
    )
