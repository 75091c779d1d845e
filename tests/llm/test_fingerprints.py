"""Tests that I-Match fingerprints depend only on a text's mid-frequency terms."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, lit, xxhash64

from tagtide.llm.fingerprints import IMatch, fingerprint_similarity
from tests.llm.made_up import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_df, collect_rows

RNG = random.Random(6)
PAGES = [
    " ".join(["the", *(f"term{RNG.randrange(2000)}" for _ in range(80))])
    for _ in range(150)
]


def compute_fingerprints(spark, texts: list[str | None]) -> list[str]:
    fingerprints_df = IMatch(documents(spark, PAGES)).fingerprint(
        documents(spark, texts)
    )
    return [
        fingerprint
        for _, fingerprint in sorted(collect_rows(fingerprints_df.drop("text")))
    ]


def test_lexicon_contains_terms_within_idf_band(spark):
    doc_freqs = Counter(term for page in PAGES for term in set(page.split()))
    band_terms = [
        (term,)
        for term, n in doc_freqs.items()
        if n >= 2 and 3 <= math.log(len(PAGES) / n) <= 4
    ]
    expected_df = make_df(spark, band_terms, "term string").select(xxhash64("term"))
    assert_same_rows(
        IMatch(documents(spark, PAGES), idf_band=(3, 4)).lexicon.rows, expected_df
    )


def test_fingerprint_ignores_order_case_and_terms_outside_idf_band(spark):
    page = PAGES[0]
    variants = [
        page,
        ", ".join(page.upper().split()[::-1]),
        f"{page} {page} tpyo",
        page.replace("the", ""),
    ]
    *variant_fps, unrelated_fp = compute_fingerprints(spark, [*variants, PAGES[1]])
    assert len(set(variant_fps)) == 1 and unrelated_fp != variant_fps[0]


def test_similarity_decreases_as_more_words_are_replaced(spark):
    def splice_pages(prefix_len: int) -> list[str]:
        return [
            " ".join(page.split()[:prefix_len] + other.split()[prefix_len:])
            for page, other in zip(PAGES, PAGES[1:])
        ]

    prefix_lengths = (81, 79, 40, 0)
    fingerprints = compute_fingerprints(
        spark,
        [text for prefix_len in prefix_lengths for text in splice_pages(prefix_len)],
    )
    n = len(PAGES) - 1
    pairs_df = make_df(
        spark,
        [(i // n, fingerprints[i % n], fp) for i, fp in enumerate(fingerprints)],
        "step int, a string, b string",
    )
    means_df = pairs_df.groupBy("step").agg(avg(fingerprint_similarity("a", "b")))
    identical, near_duplicate, half_replaced, unrelated = (
        mean for _, mean in sorted(means_df.collect())
    )
    assert (
        identical == 1
        and 0.5 < near_duplicate < 1
        and unrelated + 0.01 < half_replaced < near_duplicate
    )


def test_short_texts_use_all_their_terms(spark):
    null_fp, empty_fp, punctuation_fp, first_fp, second_fp = compute_fingerprints(
        spark, [None, "", "?!", "unheard words", "other news"]
    )
    assert null_fp == empty_fp == punctuation_fp == ":" * 11
    assert len({empty_fp, first_fp, second_fp}) == 3


def test_joined_and_inlined_lexicons_produce_same_fingerprints(spark, request):
    inlined_fps = compute_fingerprints(spark, PAGES[:20] + EDGE_CASE_TEXTS)
    request.getfixturevalue("no_broadcast")
    assert compute_fingerprints(spark, PAGES[:20] + EDGE_CASE_TEXTS) == inlined_fps


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [("::", "::", 1), ("a:b:", "a:c:", 0.5), ("a::", "::", 0)],
)
def test_similarity_counts_subsets_present_in_either_fingerprint(
    spark, first, second, expected
):
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(first), lit(second)))
        .first()[0]
        == expected
    )
