"""Compare spelling correction with a brute-force search over words at edit distance one."""

from collections import Counter
from functools import cache

import regex

from tagtide.plans import cleaning
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql


def is_one_edit_apart(word: str, other: str) -> bool:
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(word, other)) if a != b),
        min(len(word), len(other)),
    )
    a, b = word[prefix_len:], other[prefix_len:]
    return b in (a[1:], a[1::-1] + a[2:]) or b[1:] in (a, a[1:])


def test_corrections_match_brute_force_search(spark, sample, rows):
    posts = [
        (
            post_id,
            (
                None
                if text is None
                else [
                    regex.sub(r"(.)\1{2,}", r"\1\1", word)
                    for word in brute_force.tokenize(text)
                ]
            ),
        )
        for post_id, text in collect_rows(run_sql(sample, cleaning.CLEAN_TEXT_TIDY_SQL))
    ]
    counts = Counter(word for _, words in posts for word in words or ())
    frequent_words = [word for word, n in counts.items() if n >= 10]
    columns_by_table = {
        "lemmas": ("form", "lemma"),
        "stop_words": ("word",),
        "polarity_terms": ("term",),
    }
    known_words = {
        row[column]
        for table, columns in columns_by_table.items()
        for row in rows[table]
        for column in columns
    }

    @cache
    def correct_word(word: str) -> str:
        if len(word) < 3 or word in known_words:
            return word
        candidates = [
            other
            for other in frequent_words
            if counts[other] >= 10 * counts[word] and is_one_edit_apart(word, other)
        ]
        return min(candidates, key=lambda other: (-counts[other], other), default=word)

    expected = [
        (
            (post_id, None, None)
            if words is None
            else (
                post_id,
                [*map(correct_word, words)],
                sum(correct_word(w) != w for w in words),
            )
        )
        for post_id, words in posts
    ]
    assert any(n_corrected for *_, n_corrected in expected)
    assert_same_rows(cleaning.correct_spelling(spark, sample), expected)
