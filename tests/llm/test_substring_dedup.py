"""Test substring deduplication against a single-pass reference implementation."""

import random
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tagtide.llm import queries, substring_dedup, words
from tagtide.llm.substring_dedup import remove_repeats
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    run_sql,
    words_of,
)
from tests.support import assert_same_rows, make_df, get_dataset_dir


def one_pass(texts: list[str | None], window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, doc_words in enumerate(map(words_of, texts)):
        is_removed = [False] * len(doc_words)
        for start in range(len(doc_words) - window + 1):
            ngram = tuple(doc_words[start : start + window])
            if ngram in seen:
                is_removed[start : start + window] = [True] * window
            seen.add(ngram)
        runs = [
            list(run)
            for removed, run in groupby(range(len(doc_words)), is_removed.__getitem__)
            if removed
        ]
        deduped_text = b" ".join(
            word for word, removed in zip(doc_words, is_removed) if not removed
        ).decode()
        rows.append(
            (
                doc_id,
                len(doc_words),
                sum(is_removed),
                [(run[0], run[-1] + 1) for run in runs],
                deduped_text,
            )
        )
    return rows


def generate_repetitive_texts() -> list[str | None]:
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    page = generate_text(rng, 150)
    texts = [
        f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [apply_random_edits(rng, page, n % 5) for n in range(30)] + [
        generate_text(rng, n) for n in (19, 20, 21)
    ] * 2
    return rng.sample(
        texts + EDGE_CASE_TEXTS * 2, len(texts) + 2 * len(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize("window", [1, 3, 20])
def test_matches_single_pass_reference(spark, small_pieces, window):
    texts = generate_repetitive_texts()
    assert_same_rows(
        remove_repeats(documents(spark, texts), window).drop("text"),
        one_pass(texts, window),
    )


def test_hash_collisions_do_not_affect_results(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(words, "mix", lambda values: values.astype(np.uint64) % 3)
    texts = generate_repetitive_texts()
    assert_same_rows(
        remove_repeats(documents(spark, texts)).drop("text"), one_pass(texts, 20)
    )


def test_only_one_duplicate_row_retains_its_text(spark):
    text = generate_text(random.Random(2), 25)
    docs = make_df(spark, [(None, text), (4, text), (4, text)], DOCUMENT_SCHEMA)
    assert_same_rows(
        remove_repeats(docs).select("doc_id", "n_removed"),
        [(None, 25), (4, 0), (4, 25)],
    )


def test_shuffle_replication_factor_is_about_three():
    batch = pa.record_batch(
        {"key": [1], "text": [generate_text(random.Random(3), 5000)]}
    )
    super_kmers = substring_dedup._super_kmers(
        batch, 20, 4, pd.Index([], dtype="uint64")
    )["words"].to_pylist()
    assert 2.5 < sum(len(super_kmer.split()) for super_kmer in super_kmers) / 5000 < 3.5


def test_query_matches_reference_sql(spark):
    result = queries.substring_dedup(spark, get_dataset_dir("sf0.001"))
    assert_same_rows(result, run_sql("sf0.001", queries.SUBSTRING_DEDUP_SQL))
