"""Column expressions on worked examples. The texts are made up for the tests."""

import sys
import unicodedata
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from tagtide.functions import arrays, cleaning, values, words
from tagtide.plans.cleaning import clean_text_column, strip_accents
from tests import brute_force
from tests.odd_rows import DATES, NUMBERS, TEXTS
from tests.support import assert_same_rows, evaluate, settings

EXAMPLES = {
    cleaning.strip_links: {
        "veja https://t.example/x1 agora": "veja  agora",
        "a bit.ly/x bitXly/y b": "a   b",
        "like a link": "e a ",
        "[link] foto [link]": " foto ",
        "http e httpd": "http e ",
    },
    cleaning.strip_mentions: {
        "RT @ana_1: oi @bob-x!": ": oi !",
        "@a @1abc @_x": "@a @1abc @_x",
        "ART @ana ok": "A ok",
        "rt @ana ok": "rt  ok",
    },
    cleaning.squeeze_repeats: {
        "amoooo 1000!!!": "amoo 100!!",
        "aAa carro": "aAa carro",
        "a\n\n\nb\r\r\r": "a\n\n\nb\r\r",
        "😀😀😀": "😀😀",
        "😀😀😀a😀😀😀😀": "😀😀a😀😀",
        "k" * 200_000: "kk",
    },
    cleaning.clean_text: {
        "RT @ana: Câmera #Top10!": " c mera top ",
        "top 10 hoje": "top  hoje",
        "##a #b#c #": "#a b#c #",
        "a\\b": "a\\b",
        "kkkk Lindo 😀": " lindo 😀",
        "": "",
    },
    cleaning.tidy_text: {
        "RT @ana: Câmera 10 #Top!": "câmera top",
        "like [link] a link": "like a link",
    },
    cleaning.strip_accents: {"ação Ñ ß!": "acao N ß!"},
    cleaning.strip_special_chars: {"a_b, #1\t😀": "ab 1\t"},
    words.tokens: {
        "The cats, 10 running!": ["the", "cats", "running"],
        "don't\xa0go": ["dontgo"],
        "": [],
    },
    words.search_terms: {"#Tag, tag @tag #tag#b": ["#tag", "tag", "@tag", "#b"]},
    words.mentions: {"@Ana @ana @b @bob-1": ["ana", "bob-1"]},
    words.reposted_handle: {"RT @Ana: oi": "ana", " RT @ana": "", "RT\t@ana": ""},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    examples = EXAMPLES[function] | {None: None}
    assert evaluate(spark, function(col("x")), list(examples)) == list(
        examples.values()
    )


def without_accents(text: str | None) -> str | None:
    return text and "".join(
        c
        for c in unicodedata.normalize("NFD", text)
        if unicodedata.category(c)[0] != "M"
    )


def test_strips_accents_from_every_decomposable_letter(spark):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isalpha() and unicodedata.normalize("NFD", c) != c
    ]
    assert evaluate(spark, cleaning.strip_accents(col("x")), characters) == list(
        map(without_accents, characters)
    )


def test_strips_accents_and_special_characters_from_all_posts(spark, sample, rows):
    unaccented = [
        (post["id"], without_accents(post["tweet"])) for post in rows["posts"]
    ]
    assert_same_rows(strip_accents(spark, sample), unaccented)
    cleaned = [
        text and "".join(c for c in text if c.isalpha() or c.isdecimal() or c.isspace())
        for _, text in unaccented
    ]
    assert_same_rows(clean_text_column(spark, sample), [(text,) for text in cleaned])


def test_tokens_match_normalized_raw_tokens(spark):
    expected = [None if text is None else brute_force.tokenize(text) for text in TEXTS]
    assert evaluate(spark, words.tokens(col("x")), TEXTS) == expected
    assert evaluate(spark, words.normalize(words.tokenize(col("x"))), TEXTS) == expected


@pytest.mark.parametrize("keyword", ["#odd", "FIM #odd", "odd", "#οδος", "#", ""])
def test_keyword_matching(spark, keyword):
    actual = evaluate(spark, words.matches_keyword(col("x"), lit(keyword)), TEXTS)
    assert actual == [brute_force.matches(keyword, text) for text in TEXTS]


@pytest.mark.parametrize(("min_n", "max_n"), [(1, 1), (1, 3), (2, 2), (2, 4)])
def test_ngrams_are_ordered_by_length_and_position(spark, min_n, max_n):
    token_lists = [list("abcde"[:length]) for length in range(6)]
    expected = [
        [
            ngram
            for n in range(min_n, max_n + 1)
            for ngram in brute_force.ngrams(tokens, n)
        ]
        for tokens in token_lists
    ]
    ngrams_col = words.cumulative_ngrams(col("x"), max_n, min_n)
    assert evaluate(spark, ngrams_col, [*token_lists, None], "array<string>") == [
        *expected,
        None,
    ]


def test_value_counts_ignores_null_elements(spark):
    inputs = [[], [None], [3], [2, None, 1, 2, 2, 1, 5]]
    for items, counts in zip(
        inputs, evaluate(spark, arrays.value_counts(col("x")), inputs, "array<int>")
    ):
        assert [tuple(entry.values()) for entry in counts] == sorted(
            Counter(filter(None, items)).items()
        )


def test_parse_unsigned_bigint_accepts_only_digits(spark):
    assert evaluate(spark, values.parse_unsigned_bigint(col("x")), NUMBERS) == list(
        map(brute_force.number, NUMBERS)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def test_timestamps_use_utc_regardless_of_session_time_zone(spark, zone):
    expected = list(map(brute_force.time_of, DATES))
    timestamp_col = values.parse_time(col("x"))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, timestamp_col, DATES) == [
            time and time.replace(tzinfo=timezone.utc) for time in expected
        ]
        assert evaluate(spark, values.format_time(timestamp_col), DATES) == [
            time and str(time) for time in expected
        ]
        assert evaluate(spark, values.day_of(timestamp_col), DATES) == [
            time and time.date() for time in expected
        ]


def test_day_of_handles_epoch_boundary(spark):
    times = [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(1970, 1, 1)]
    assert evaluate(spark, values.day_of(col("x")), times, "timestamp") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_timestamp_literal_rejects_invalid_date():
    with pytest.raises(ValueError):
        values.timestamp_literal("2021-06-31 00:00:00")
