"""Test the filter's approximate n-gram counts and the resulting scores against exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.llm import language_model, queries
from tagtide.llm.language_model import LanguageModel, Smoothing
from tagtide.sources.folders import Folder
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, get_dataset_dir, collect_rows

RNG = random.Random(9)
PAGES = [generate_text(RNG, 80) for _ in range(30)]
TRAINING_TEXTS = [
    apply_random_edits(RNG, page, 4) for page in PAGES * 5
] + EDGE_CASE_TEXTS
EVAL_TEXTS = [*PAGES, *EDGE_CASE_TEXTS, "never heard of"]


def compute_exact_scores(order: int, smoothing: Smoothing) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = ["begin"] * order + words_of(text, lower=True) + ["end"]
        return [
            [tuple(tokens[end - n : end + 1]) for n in range(order)]
            for end in range(order, len(tokens))
        ]

    counts = Counter(
        gram
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for gram in ngrams
    )
    context_counts = Counter(
        gram[:-1]
        for text in TRAINING_TEXTS
        for ngrams in extract_ngrams(text)
        for gram in ngrams
    )
    total = context_counts[()] + sum(len(gram) == 1 for gram in counts) + 1

    def log_probability(ngrams: list[tuple]) -> float:
        probability = (counts[ngrams[0]] + 1) / total
        for gram in ngrams[1:]:
            weight = smoothing.most_trust / (
                context_counts[gram[:-1]] + smoothing.half_count
            )
            probability = (
                weight * counts[gram]
                + (1 - weight * context_counts[gram[:-1]]) * probability
            )
        return math.log10(probability)

    return [
        (doc_id, len(doc_ngrams), sum(ngrams[0] in counts for ngrams in doc_ngrams))
        + (
            sum(log_probability(ngrams[:1]) for ngrams in doc_ngrams),
            sum(map(log_probability, doc_ngrams)),
        )
        for doc_id, doc_ngrams in enumerate(map(extract_ngrams, EVAL_TEXTS))
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_approximate_exact_scores_with_and_without_broadcast(
    spark, small_pieces, work_dir, order
):
    LanguageModel.train(documents(spark, TRAINING_TEXTS), order).save(
        Folder(spark, work_dir)
    )
    model = LanguageModel.load(Folder(spark, work_dir))
    smoothing = Smoothing(half_count=5)
    scored = sorted(
        collect_rows(model.score(documents(spark, EVAL_TEXTS), smoothing).drop("text"))
    )
    for (*counts, base, score), (*exact_counts, exact_base, exact_score) in zip(
        scored, compute_exact_scores(order, smoothing)
    ):
        assert (counts, base) == (exact_counts, pytest.approx(exact_base))
        # Each quantization level spans a factor of sqrt(2), which bounds the error in a ratio of two counts.
        assert score == pytest.approx(
            exact_score, abs=counts[1] * math.log10(math.sqrt(2))
        )
    assert_same_rows(
        model.score(documents(spark, EVAL_TEXTS), smoothing, broadcast_bytes=0).drop(
            "text"
        ),
        scored,
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**63, size=40_000, dtype=np.uint64) * 2
    counts = rng.zipf(1.8, 20_000)
    shard = language_model._build_shard(
        0, iter([pa.record_batch({"gram": hashes[:20_000], "count": counts})])
    )
    levels, _ = language_model._lookup_ngrams(
        hashes, *language_model._concat_shards(shard.to_pylist(), 1)
    )
    true_levels = np.searchsorted(
        language_model._LEVEL_LOWER_BOUNDS, np.pad(counts, (0, 20_000)), side="right"
    )
    assert (levels >= true_levels).all()
    assert (levels > true_levels).mean() < 0.02


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_model_trained_on_empty_corpus_scores_zero(spark, broadcast_bytes):
    scored_df = LanguageModel.train(documents(spark, [])).score(
        documents(spark, ["a b"]), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(scored_df, [(0, "a b", 3, 0, 0.0, 0.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark):
    held_out_df = queries.language_model_scores(
        spark, get_dataset_dir("sf0.01")
    ).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.95 * base_score < score < 0
