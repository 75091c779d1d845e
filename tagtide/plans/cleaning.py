"""Text cleaning plans for posts: the full pipelines and each individual step."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lower

from tagtide.functions import cleaning
from tagtide.operators import spelling
from tagtide.plans import sql
from tagtide.sources.tables import TableReader
from tagtide.staging import materialize

_PUNCTUATION = r"\x21\x22\x24-\x2F\x3A-\x40\x5B\x5D-\x60\x7B-\x7E•"


def _clean_posts(
    spark: SparkSession, data_dir: str, cleaner: Callable[[Column], Column]
) -> DataFrame:
    return (
        TableReader(spark, data_dir)
        .spread("posts")
        .select("id", cleaner(col("tweet")).alias("clean"))
    )


def _build_cleaning_sql(*steps: str) -> str:
    """Build a SQL query that applies the named cleaning steps to the post text, in order."""
    expr = "tweet"
    for step in steps:
        expr = {
            "mentions": sql.replace(
                sql.replace(expr, f"RT[{sql.WHITESPACE_CHARS}]{sql.MENTION_PATTERN}"),
                sql.MENTION_PATTERN,
            ),
            "links": sql.replace(
                sql.replace(expr, f"http[^{sql.WHITESPACE_CHARS}]+"),
                rf"bit[^\n]ly/[^{sql.WHITESPACE_CHARS}]+",
            ),
            "placeholder letters": f"trim({expr}, '[link]')",
            "placeholder": f"replace({expr}, '[link]', '')",
            "case": sql.lower(expr),
            "hashtags": sql.replace(expr, f"#([^{sql.WHITESPACE_CHARS}]+)", r"\1"),
            "punctuation": sql.replace(expr, f"[{_PUNCTUATION}â]+", " "),
            "tidy punctuation": sql.replace(expr, f"[{_PUNCTUATION}]+", " "),
            "spaces": sql.replace(expr, f"[{sql.WHITESPACE_CHARS}]+", " "),
            "digits": sql.replace(expr, "[0-9]"),
            "edges": f"trim({expr}, ' ')",
        }[step]
    return f"SELECT id, {expr} AS clean FROM posts"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repost markers, mentions, links, hashtag symbols, punctuation and digits, and lowercase the text."""
    return _clean_posts(spark, data_dir, cleaning.clean_text)


CLEAN_TEXT_SQL = _build_cleaning_sql(
    "mentions",
    "links",
    "placeholder letters",
    "case",
    "hashtags",
    "punctuation",
    "spaces",
    "digits",
)


def clean_text_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every post for analysis, keeping words intact and normalizing whitespace."""
    return _clean_posts(spark, data_dir, cleaning.tidy_text)


CLEAN_TEXT_TIDY_SQL = _build_cleaning_sql(
    "mentions",
    "links",
    "placeholder",
    "case",
    "hashtags",
    "tidy punctuation",
    "digits",
    "spaces",
    "edges",
)


def clean_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post text with accents and special characters removed."""
    cleaned_text = cleaning.strip_special_chars(cleaning.strip_accents(col("tweet")))
    return (
        TableReader(spark, data_dir).spread("posts").select(cleaned_text.alias("tweet"))
    )


def squeeze_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize elongated words by truncating runs of a repeated character to two."""
    return _clean_posts(spark, data_dir, cleaning.squeeze_repeats).withColumnRenamed(
        "clean", "squeezed"
    )


SQUEEZE_REPEATS_SQL = """
SELECT id, CASE WHEN tweet IS NOT NULL THEN coalesce(array_to_string(list_filter(
           letters, lambda x, i: i < 3 OR x = chr(10) OR x <> letters[i - 1] OR x <> letters[i - 2]), ''), '')
       END AS squeezed
FROM (SELECT *, string_split(tweet, '') AS letters FROM posts)"""


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repost markers and mentions from every post."""
    return _clean_posts(spark, data_dir, cleaning.strip_mentions)


STRIP_MENTIONS_SQL = _build_cleaning_sql("mentions")


def strip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links from every post, and trim any characters of the ``[link]`` placeholder from both ends."""
    return _clean_posts(spark, data_dir, cleaning.strip_links)


STRIP_LINKS_SQL = _build_cleaning_sql("links", "placeholder letters")


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase every post using Unicode case mapping."""
    return _clean_posts(spark, data_dir, lower)


LOWERCASE_SQL = _build_cleaning_sql("case")


def unwrap_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the leading ``#`` from the hashtags in every post."""
    return _clean_posts(spark, data_dir, cleaning.unwrap_hashtags)


UNWRAP_HASHTAGS_SQL = _build_cleaning_sql("hashtags")


def strip_punctuation(
    spark: SparkSession, data_dir: str, punctuation: str = cleaning.PUNCTUATION
) -> DataFrame:
    """Replace each run of the given punctuation characters with a single space."""
    return _clean_posts(
        spark, data_dir, lambda text: cleaning.strip_punctuation(text, punctuation)
    )


STRIP_PUNCTUATION_SQL = _build_cleaning_sql("punctuation")


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each run of whitespace with a single space."""
    return _clean_posts(spark, data_dir, cleaning.collapse_whitespace)


COLLAPSE_WHITESPACE_SQL = _build_cleaning_sql("spaces")


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the digits 0 to 9 from every post."""
    return _clean_posts(spark, data_dir, cleaning.strip_digits)


STRIP_DIGITS_SQL = _build_cleaning_sql("digits")


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove accents from every post, leaving the text otherwise unchanged."""
    return _clean_posts(spark, data_dir, cleaning.strip_accents)


def strip_special_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only letters, digits and whitespace in every post."""
    return _clean_posts(spark, data_dir, cleaning.strip_special_chars)


STRIP_SPECIAL_CHARS_SQL = rf"SELECT id, regexp_replace(tweet, '[^\pL\p{{Nd}}{sql.WHITESPACE_CHARS}]', '', 'g') AS clean FROM posts"


def correct_spelling(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Correct elongated and misspelled words using word frequencies from the posts themselves.

    Words in the lemma, stop-word and polarity tables are left unchanged. Any other word is replaced by the
    most frequent word at edit distance 1, if that word is at least ``factor`` times as frequent.
    """
    tables = TableReader(spark, data_dir)
    posts = materialize(
        tables.spread("posts").select(
            "id", spelling.tokenize_for_spelling(col("tweet")).alias("words")
        )
    )
    known_words = tables.read("lemmas").select(explode(array("form", "lemma")))
    known_words = known_words.union(tables.read("stop_words").select("word")).union(
        tables.read("polarity_terms").select("term")
    )
    return spelling.correct_words(
        posts, spelling.learn_corrections(posts, known_words, factor)
    )
