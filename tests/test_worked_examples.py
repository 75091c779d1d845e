"""Test jobs on small synthetic inputs against results derived by hand from their intended behavior."""

import math
from datetime import date, timedelta

import pytest

from tagtide.catalog import jobs
from tests.odd_rows import NOON, make_post
from tests.support import assert_same_rows, collect_rows, write_tables

DAY = date(2021, 6, 26)


def labelled(label_id: int, post_id: str, tweet: str, *labels: str) -> dict:
    return {
        "label_id": label_id,
        "id": post_id,
        "tweet": tweet,
        "annotations": [{"result": label} for label in labels],
    }


TABLES = {
    "posts": [
        make_post("#a #b good", 20, 300, id="10", nlikes="5", nretweets="1"),
        make_post("#a #b good", 20, 600, id="10", nlikes="8", nretweets="2"),
        make_post("#a not good", 30, 600, id="9", nlikes="1.2K", user_id_str="8"),
        make_post("cats the", 40, 600, id="nan", lang="en"),
        make_post(None, 50, 600, id="11"),
    ],
    "keyword_registry": [("#a",), ("#a",), ("#none",)],
    "lemmas": [("cats", "cat")],
    "stop_words": [("the", "en"), ("not", "en"), ("a", "pt")],
    "polarity_terms": [("good", 2, False), ("not", 0, True)],
    "tagged_words": [(1, 1, "Good", "JJ")],
    "labeled_posts": [
        labelled(1, "10", "good", "negative", "positive"),
        labelled(2, "10", "good", "positive"),
        labelled(3, "9", "not good"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on ``TABLES`` with optional table overrides."""
    return lambda job_name, **overrides: jobs()[job_name](
        spark, write_tables(tmp_path, **(TABLES | overrides))
    )


def test_ids_are_sorted_numerically_with_nulls_first(run):
    assert [row[0] for row in collect_rows(run("sort_by_id"))] == [None, 9, 10, 10, 11]


def test_language_filter_keeps_posts_with_null_or_invalid_dates(run):
    assert (
        run(
            "filter_language",
            posts=[
                make_post(date=None),
                make_post(date="June 31"),
                make_post(lang="en"),
            ],
        ).count()
        == 2
    )


def test_keyword_bursts_detects_spike_and_ignores_constant_volume(run):
    baseline = [
        make_post("#a #flat", 3600 * hour, 3600 * hour)
        for hour in range(40)
        for _ in range(10)
    ]
    spike = [make_post("#a", 3600 * 30, 3600 * 30)] * 25 + [
        make_post("#a", date="1970-01-01 00:00:00")
    ] * 9
    bursts_df = run(
        "keyword_bursts", posts=baseline + spike, keyword_registry=[("#a",), ("#flat",)]
    )
    assert_same_rows(bursts_df, [("#a", NOON + timedelta(hours=30), 1, 35, 35, 10.0)])


def test_key_terms_are_ranked_by_weight_and_all_indices_map_to_terms(run):
    posts = [make_post("x y", id="1"), make_post("x", id="2")]
    assert_same_rows(
        run("post_key_terms", posts=posts),
        [("1", [1, 2, 0], ["y", "x_y", "x"]), ("2", [0], ["x"])],
    )
    assert_same_rows(
        run("indices_to_terms", posts=posts),
        [("1", [0, 1, 2], ["x", "y", "x_y"]), ("2", [0], ["x"])],
    )


def test_mentions_count_once_per_post_and_reposts_require_rt_prefix(run):
    posts = [make_post("RT @Ana: good @ana @bob"), make_post("not good RT @ana")]
    assert_same_rows(
        run("mention_sentiment", posts=posts),
        [("ana", 2, 1, 1, 1, 0), ("bob", 1, 0, 1, 0, 0)],
    )


def test_collocation_lift_is_ratio_of_observed_to_expected_count(run):
    posts = [make_post("black cats")] * 5 + [
        make_post("black tea"),
        make_post("green tea"),
    ]
    assert_same_rows(
        run("collocations", posts=posts), [("black", "cat", 5, 5 * 7 / (6 * 5))]
    )


def test_spelling_correction_handles_each_edit_type(run):
    long_word = "abcdefghij" * 5
    vocabulary_posts = [make_post(f"house mouse goods ox {long_word}", id="0")] * 10
    misspelled = f"Hose houses housa huose louse, mouuuuse hoes good oh oxe {long_word[:-1]} twice-mause mause"
    expected = f"house house house house house mouse hoes good oh ox {long_word} twice mause mause"
    posts = [
        *vocabulary_posts,
        make_post(misspelled, id="1"),
        make_post("42!", id="2"),
        make_post(None, id="3"),
    ]
    corrected_df = run("correct_spelling", posts=posts).filter("id != '0'")
    assert_same_rows(
        corrected_df, [("1", expected.split(), 8), ("2", [], 0), ("3", None, None)]
    )
