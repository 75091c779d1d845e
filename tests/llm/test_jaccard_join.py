"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tagtide.llm import jaccard_join, queries
from tagtide.llm.jaccard_join import JaccardJoin, drop_near_duplicates, near_duplicates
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


def build_shingle_sets(texts: list[str | None], length: int) -> list[set]:
    tokenized = [words_of(text, lower=True) for text in texts]
    return [
        {
            tuple(tokens[i : i + length])
            for i in range(max(len(tokens) - length, 0) + 1)
            if tokens
        }
        for tokens in tokenized
    ]


def brute_force_jaccard_clusters(
    texts: list[str | None], threshold: float, length: int
) -> list[tuple]:
    shingles = build_shingle_sets(texts, length)
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(
            str(threshold)
        ) * len(shingles[a] | shingles[b]):
            root_id, merged_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                root_id if old_id == merged_id else old_id for old_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def generate_near_duplicates(rng: random.Random) -> list[str | None]:
    """Generate star- and chain-shaped clusters of texts near the similarity threshold, many sharing a footer."""
    footer = generate_text(rng, 30)
    texts = EDGE_CASE_TEXTS * 2
    for n_words in (6, 12, 31, 36, 66, 140, 300):
        base_text = chained_text = (
            f"{generate_text(rng, n_words)} {footer * (n_words % 2)}"
        )
        for _ in range(14):
            chained_text = apply_random_edits(rng, chained_text, n_words // 40 + 1)
            texts += [
                chained_text,
                apply_random_edits(rng, base_text, rng.randint(0, n_words // 20 + 1)),
            ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("threshold", "length", "class_limits"),
    [(0.8, 5, (64, 16_384)), (0.8, 5, (2, 9)), (0.5, 2, (1, 3, 20)), (1, 5, ())],
)
def test_components_match_brute_force(
    spark, small_pieces, threshold, length, class_limits
):
    texts = generate_near_duplicates(random.Random(len(class_limits)))
    result_df = near_duplicates(
        documents(spark, texts), threshold, length, class_limits
    )
    assert_same_rows(
        result_df.drop("text"), brute_force_jaccard_clusters(texts, threshold, length)
    )


def test_finds_all_similar_pairs_and_counts_exact_duplicates(spark, small_pieces):
    texts = generate_near_duplicates(random.Random(7))
    texts += texts[:30]
    shingles = build_shingle_sets(texts, 5)
    first_id_by_text = {}
    original_ids = [
        first_id_by_text.setdefault(text or "", doc_id)
        for doc_id, text in enumerate(texts)
    ]
    pairs = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    distinct_pairs = [
        (a, b, similarity)
        for a, b, similarity in pairs
        if (original_ids[a], original_ids[b]) == (a, b)
    ]
    assert 20 < len(distinct_pairs) < len(pairs)

    join = JaccardJoin(documents(spark, texts), class_limits=(2, 9))
    assert_same_rows(join.pairs(), distinct_pairs)
    expected_counts = [
        (doc_id, original_id, sum(doc_id in pair[:2] for pair in pairs))
        for doc_id, original_id in enumerate(original_ids)
    ]
    assert_same_rows(join.link_counts().drop("text"), expected_counts)


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    rows = [
        (None, "a b", "x", "y"),
        (7, "A  b", "x", "y"),
        (7, "A  b", "x", "y"),
        (1, None, "x", "y"),
    ]
    docs_df = make_df(spark, rows, f"{DOCUMENT_SCHEMA}, key string, n_links string")
    join = JaccardJoin(docs_df)
    empty_join = JaccardJoin(docs_df.limit(0))
    assert_same_rows(join.pairs(), [(7, None, 1.0)])
    counts_df = join.link_counts().select("doc_id", "key", "original_id", "n_links")
    assert_same_rows(
        counts_df,
        [(None, "x", None, 2), (7, "x", 7, 2), (7, "x", 7, 2), (1, "x", 1, 0)],
    )
    assert empty_join.pairs().isEmpty() and empty_join.link_counts().isEmpty()


def test_similarity_threshold_is_inclusive(spark, no_broadcast):
    tokens = [f"w{n}" for n in range(104)]
    texts = [" ".join(part) for part in (tokens, tokens[:84], tokens[21:])]
    result_df = near_duplicates(documents(spark, texts))
    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2)]
    )


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    verify = jaccard_join._verified
    candidate_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count()) or verify(*args),
    )
    rng = random.Random(5)
    base_text = generate_text(rng, 200)
    result_df = near_duplicates(
        documents(
            spark,
            [f"{apply_random_edits(rng, base_text, 1)} visit {n}" for n in range(600)],
        )
    )
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 600)])
    assert sum(candidate_counts) < 2 * 600


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = make_df(
        spark,
        [(None, "a b"), (7, "A  b"), (7, "A  b"), (None, "c"), (1, ""), (1, "")],
        DOCUMENT_SCHEMA,
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(7, "A  b"), (None, "c"), (1, ""), (1, "")]
    )


def test_query_matches_reference_sql(spark):
    result_df = queries.jaccard_components(spark, get_dataset_dir("sf0.01"))
    assert_same_rows(result_df, run_sql("sf0.01", queries.JACCARD_COMPONENTS_SQL))
