"""Test that each sketch's estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tagtide.plans import estimates
from tests import brute_force
from tests.brute_force import time_of
from tests.support import collect_rows


def test_keyword_reach(spark, large_sample, large_rows):
    reach = {
        keyword: counts
        for keyword, *counts in collect_rows(
            estimates.approx_keyword_reach(spark, large_sample)
        )
    }
    for keyword in brute_force.get_registered_keywords(large_rows):
        authors = [
            post["user_id_str"]
            for post in large_rows["posts"]
            if brute_force.matches(keyword, post["tweet"])
        ]
        n_authors = pytest.approx(len(set(authors) - {None}), rel=0.05, abs=2)
        assert reach.get(keyword) == ([len(authors), n_authors] if authors else None)


@pytest.mark.parametrize("one_in", [500, 10_000])
def test_frequent_terms(spark, large_sample, large_rows, one_in):
    actual = collect_rows(estimates.approx_frequent_terms(spark, large_sample, one_in))
    documents = brute_force.lemmatize_posts(large_rows, large_rows["posts"])
    for n in (1, 2, 3):
        exact = Counter(
            gram for words in documents for gram in brute_force.ngrams(words, n)
        )
        estimated, threshold = {
            term: count for size, term, count in actual if size == n
        }, exact.total() / one_in
        assert {
            term for term, count in exact.items() if count >= threshold
        } <= estimated.keys()
        assert all(
            exact[term] >= threshold / 2 >= abs(count - exact[term])
            for term, count in estimated.items()
        )


def test_vocabulary_size(spark, large_sample, large_rows):
    dated_posts = [post for post in large_rows["posts"] if time_of(post["date"])]
    daily_ngrams = defaultdict(list)
    cumulative_vocab = defaultdict(set)
    expected = []
    for post, words in zip(
        dated_posts, brute_force.lemmatize_posts(large_rows, dated_posts)
    ):
        for n in range(1, min(len(words), 3) + 1):
            daily_ngrams[time_of(post["date"]).date(), n] += brute_force.ngrams(
                words, n
            )
    for (day, n), ngrams in sorted(daily_ngrams.items()):
        cumulative_vocab[n].update(ngrams)
        sizes = (
            pytest.approx(len(vocab), rel=0.05, abs=2)
            for vocab in (set(ngrams), cumulative_vocab[n])
        )
        expected.append((day, n, len(ngrams), *sizes))
    assert (
        sorted(collect_rows(estimates.approx_vocabulary_size(spark, large_sample)))
        == expected
    )


def test_arrival_lag(spark, large_sample, large_rows):
    lags = defaultdict(list)
    for post in large_rows["posts"]:
        if time_of(post["date"]):
            lags[post["polled_at"].date()].append(
                (post["polled_at"] - time_of(post["date"])) // timedelta(seconds=1)
            )
    actual = collect_rows(estimates.approx_arrival_lag(spark, large_sample))
    assert sorted(row[0] for row in actual) == sorted(lags)
    for day, n_rows, *percentiles, max_lag in actual:
        exact = sorted(lags[day])
        assert (n_rows, max_lag) == (len(exact), exact[-1])
        for quantile, lag in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(bisect_left(exact, lag) + 1, bisect_right(exact, lag) + 1)
            assert (
                min(abs(rank - quantile * n_rows) for rank in ranks)
                <= 0.001 * n_rows + 1
            )


def test_frequent_terms_returns_no_rows_for_empty_input(spark, empty):
    assert estimates.approx_frequent_terms(spark, empty).isEmpty()
