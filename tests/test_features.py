"""Batched term counting gives the same results as counting each document separately."""

import math
from collections import Counter

import pytest

from tagtide.operators.annotation import Annotator
from tagtide.operators.features import Vocabulary, term_statistics
from tests.support import assert_same_rows, make_df, settings

TERM_LISTS = [
    None,
    [],
    list("abab"),
    ["c", None, "a", "rare"],
    list("abab"),
    ["", "é", "", "é", "c"],
    None,
    ["zero"],
    None,
]
TERMS = ["a", "b", "", "c", "é"]
IDF = [math.log(7 / (doc_freq + 1)) for doc_freq in (3, 2, 1, 2, 1)]
TERM_COUNTS = [
    Counter(sorted(TERMS.index(term) for term in terms or [] if term in TERMS))
    for terms in TERM_LISTS
]


@pytest.fixture
def documents(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        yield make_df(
            spark, list(enumerate(TERM_LISTS)), "id int, terms array<string>"
        ).coalesce(1)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_term_statistics_aggregate_across_batches_without_posexplode(
    documents, plan_of
):
    stats_df = term_statistics(documents)
    expected = [
        ("a", 5, 3),
        ("b", 4, 2),
        ("", 2, 1),
        ("c", 2, 2),
        ("é", 2, 1),
        ("rare", 1, 1),
        ("zero", 1, 1),
    ]
    assert_same_rows(stats_df, [*expected, (None, 7, 6)])
    assert "posexplode" not in plan_of(stats_df)


def test_weights_are_computed_without_sorting_terms(either_join, documents, plan_of):
    weights_df = Vocabulary.fit(documents, size=5).weights(documents)
    expected = [
        (doc_id, i, TERMS[i], n, n * IDF[i])
        for doc_id, counts in enumerate(TERM_COUNTS)
        for i, n in counts.items()
    ]
    assert_same_rows(weights_df, expected)
    assert "sort_array(terms" not in plan_of(weights_df)


def test_indices_map_to_words_without_string_cast(spark, documents, plan_of):
    expected = [
        ([4, 0, 4, 2], ["é", "a", "é", ""]),
        ([5, -1, None, 1], [None, None, None, "b"]),
        ([], []),
        (None, None),
    ]
    indices_df = make_df(
        spark, [(indices,) for indices, _ in expected], "indices array<int>"
    ).repartition(1)
    words_df = Vocabulary.fit(documents, size=5).with_words(
        indices_df, "indices", "words"
    )
    assert_same_rows(words_df, expected)
    assert "as array<string>" not in plan_of(words_df)


@pytest.mark.parametrize("weighted", [False, True])
def test_sparse_entries_match_mllib_vectors(documents, weighted):
    vocabulary = Vocabulary.fit(documents, size=5)
    vectors = [
        row.features
        for row in vocabulary.with_vectors(documents, weighted=weighted).collect()
    ]
    expected = [(vector.indices.tolist(), vector.values.tolist()) for vector in vectors]
    assert_same_rows(vocabulary.entries(documents, weighted=weighted), expected)


def test_stored_terms_rebuilt_in_batches_match_direct_terms_and_counts(spark, plan_of):
    lemmas_df = make_df(spark, [("cats", "cat")], "form string, lemma string")
    annotator = Annotator(
        lemmas_df, make_df(spark, [("the", "en")], "word string, lang string")
    )
    texts = [
        None,
        "",
        "12",
        "one",
        None,
        "",
        "one",
        "two",
        None,
        "the cats",
        "é",
        "The cats saw the cats run",
    ]
    posts_df = make_df(spark, list(enumerate(texts)), "id int, tweet string").coalesce(
        1
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        stored_df = annotator.stored_terms(posts_df, keep=["id"])
        direct_df = annotator.with_terms(posts_df).select("id", "terms")
        assert_same_rows(stored_df, direct_df)
        vocabulary = Vocabulary.fit(direct_df)
        assert_same_rows(
            vocabulary.with_counts(stored_df), vocabulary.with_counts(direct_df)
        )
    for counts_df in (
        term_statistics(stored_df),
        vocabulary.with_counts(stored_df).drop("terms"),
    ):
        plan = plan_of(counts_df)
        assert "lambda" not in plan and plan.count("ArrowEvalPython") == 1


def test_min_df_is_applied_before_vocabulary_size_limit(spark):
    documents_df = make_df(
        spark,
        [(list("x" * 9 + "y" * 9 + "abc"),), (list("abcc"),)],
        "terms array<string>",
    )
    vocabulary = Vocabulary.fit(documents_df, size=2, min_df=2)
    assert_same_rows(
        vocabulary.table.select("term_index", "term"), [(0, "c"), (1, "a")]
    )


def test_key_terms_are_ranked_by_tf_idf_in_one_udf_pass(documents, plan_of):
    vocabulary = Vocabulary.fit(documents, size=5)
    ranked_indices = [
        sorted(counts, key=lambda i: (-round(counts[i] * IDF[i], 6), i))
        for counts in TERM_COUNTS
    ]
    for k in (0, 1, 5):
        key_indices_df = vocabulary.with_key_indices(documents, k).drop("terms")
        assert plan_of(key_indices_df).count("ArrowEvalPython") == 1
        assert_same_rows(
            key_indices_df,
            [(doc_id, indices[:k]) for doc_id, indices in enumerate(ranked_indices)],
        )
