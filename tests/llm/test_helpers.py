"""Tests for word splitting, running totals and document keys."""

import hashlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.corpus import Corpus
from tagtide.llm.offsets import with_offset
from tagtide.llm.words import Words
from tests.llm.made_up import DOCUMENT_SCHEMA, words_of
from tests.support import assert_same_rows, make_df, collect_rows

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "\x00", " ", "\n", "\xa0", "abcdefgh", "x" * 30]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)))
def test_words_are_split_and_hashed_like_byte_strings(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [words_of(text, lower=True) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    for length in (1, 3):
        ngrams = [
            b" ".join(tokens[i : i + length])
            for tokens in expected
            if tokens
            for i in range(max(len(tokens) - length, 0) + 1)
        ]
        hashes = words.hash_runs(*words.windows(length))
        assert words.join_runs(*words.windows(length)).to_pylist() == ngrams
        assert (
            len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(np.unique(hashes))
        )


def test_offsets_accumulate_across_range_partitions_of_skewed_group(spark):
    groups = {"hot": [2] * 300 + [5] * 50, None: [1, 3, 4], "quiet": [7]}
    df = make_df(
        spark,
        [(name, size) for name, sizes in groups.items() for size in sizes],
        "name string, size int",
    )
    expected = [
        (name, *pair)
        for name, sizes in groups.items()
        for pair in zip(sizes, accumulate(sizes, initial=0))
    ]
    assert_same_rows(with_offset(df.repartition(5), "size", ["size"], "name"), expected)


def test_keys_follow_document_order_with_null_and_duplicate_ids(spark):
    tied_texts = sorted("xyz", key=lambda text: hashlib.md5(text.encode()).hexdigest())
    ordered_rows = [
        (-5, None),
        *((3, text) for text in tied_texts),
        (9, "a"),
        (9, "a"),
        (None, "b"),
    ]
    keyed_df = Corpus(make_df(spark, ordered_rows[::-1], DOCUMENT_SCHEMA)).select(
        "doc_id", "text"
    )
    assert sorted(collect_rows(keyed_df)) == [
        (key, *row) for key, row in enumerate(ordered_rows, 1)
    ]
