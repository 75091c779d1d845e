"""Topic models recover the themes of a synthetic corpus and produce valid probability weights."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, CountVectorizer

from tagtide.kernels import topics as kernel
from tagtide.models.grouped_topics import Corpora, GroupedTopics
from tagtide.models.topics import TopicModel
from tagtide.operators.annotation import Annotator
from tagtide.operators.features import Vocabulary
from tagtide.plans import features, streams, topics
from tagtide.sources.folders import Folder
from tagtide.sources.schemas import POLLED_POST_SCHEMA
from tagtide.streaming.topic_refresh import TopicRefresh
from tests import brute_force
from tests.arrivals import Arrivals
from tests.odd_rows import make_post
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, write_tables

# Synthetic vocabulary: each word's first letter identifies its theme.
THEMES = {
    theme: [theme + letter for letter in "abcdefghijklmnopqrst"] for theme in "xyz"
}
POLARITY = [
    {"term": "xa", "polarity": 1, "negator": False},
    {"term": "ya", "polarity": -1, "negator": False},
]


def make_themed_posts(n_posts: int = 600) -> list[dict]:
    rng = random.Random(11)
    texts = [
        " ".join(["#1 the", *rng.choices(THEMES["xyz"[i % 3]], k=12)])
        for i in range(n_posts)
    ]
    return [
        make_post(text, 600 * i, 600 * i, id=str(i))
        for i, text in enumerate([*texts, texts[0], None, "", "#1 #2 the"])
    ]


TABLES = {
    "posts": make_themed_posts(),
    "stop_words": [("the", "en")],
    "polarity_terms": POLARITY,
}


@pytest.fixture(scope="module")
def themed(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("themed"), keyword_registry=[("#1",), ("#2",)], **TABLES
    )


def assert_probabilities(weights: list[float]) -> None:
    assert list(weights) == sorted(weights, reverse=True)
    assert weights[-1] > 0
    assert sum(weights) <= 1


def assert_themes_found(top_terms: list[tuple]) -> None:
    """Assert that ``(topic, rank, term, weight)`` rows hold 15 terms per topic, mostly from one distinct theme."""
    dominant_themes = set()
    for topic in range(3):
        _, ranks, terms, weights = zip(
            *sorted(row for row in top_terms if row[0] == topic)
        )
        assert ranks == tuple(range(1, 16))
        assert_probabilities(weights)
        ((theme, n_terms),) = Counter(term[0] for term in set(terms)).most_common(1)
        assert n_terms >= 12
        dominant_themes.add(theme)
    assert dominant_themes == set(THEMES)


def test_tf_idf_vectors_match_mllib(spark, either_join):
    term_lists = [["a", "a", "b"], ["a", "c", ""], [], ["c", "c", "a"]]
    documents_df = make_df(
        spark, list(enumerate(term_lists)), "id int, terms array<string>"
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="tf").fit(documents_df)
    tf_df = vectorizer.transform(documents_df)
    vocabulary = Vocabulary.fit(documents_df)

    def collect_weights(vectors_df, terms: list[str]) -> list[tuple]:
        return [
            (row.id, term, float(row.features[i]))
            for row in vectors_df.collect()
            for i, term in enumerate(terms)
        ]

    assert_same_rows(
        collect_weights(
            vocabulary.with_vectors(documents_df, weighted=True), ["a", "c", "", "b"]
        ),
        collect_weights(
            IDF(inputCol="tf", outputCol="features").fit(tf_df).transform(tf_df),
            vectorizer.vocabulary,
        ),
    )


def test_size_limited_vocabulary_breaks_ties_alphabetically(spark):
    documents_df = make_df(spark, [(list("zzzdcbbccdda"),)], "terms array<string>")
    vocabulary = Vocabulary.fit(documents_df, size=3)
    assert_same_rows(
        vocabulary.table.select("term_index", "term"), [(0, "c"), (1, "d"), (2, "z")]
    )
    assert_same_rows(
        Vocabulary.fit(documents_df, size=2).with_counts(documents_df).drop("terms"),
        [([0, 1], [3, 3])],
    )


def test_topic_report_lists_terms_with_high_tf_idf(spark, sample):
    terms, total_weights = {}, Counter()
    for _, index, term, _, weight in collect_rows(run_sql(sample, features.TF_IDF_SQL)):
        terms[index] = term
        total_weights[index] += weight
    report = sorted(collect_rows(topics.topic_report(spark, sample)))
    assert [row[0] for row in report] == [0, 1, 2]
    assert len({row[1:] for row in report}) == 3
    for _, indices, weights, words in report:
        assert len(set(indices)) == 15
        assert words == tuple(terms[index] for index in indices)
        assert sum(
            total_weights[index] for index in indices
        ) / 15 > total_weights.total() / len(total_weights)
        assert_probabilities(weights)


def test_fit_topics_on_counts_recovers_themes(spark, themed):
    assert_themes_found(collect_rows(topics.fit_topics_on_counts(spark, themed)))


def test_fit_does_not_subsample_large_corpus(spark):
    documents = [(row["tweet"].split()[2:],) for row in make_themed_posts(4500)[:4500]]
    model = TopicModel.fit(make_df(spark, documents, "words array<string>"), "words")
    term_counts = [
        row.tf for row in model.vocabulary.table.orderBy("term_index").collect()
    ]
    assert (
        model.counts.sum(axis=0) == pytest.approx(term_counts)
        and sum(term_counts) == 4500 * 12
    )
    assert_themes_found(collect_rows(model.top_terms().drop("term_index")))


@pytest.mark.parametrize("k", [1, 3, 8])
def test_blockwise_counts_match_per_document_counts(monkeypatch, k):
    for name, size in {
        "_ENTRIES_PER_BLOCK": 500,
        "_ENTRIES_PACKED_TOGETHER": 2000,
        "_CELLS_AT_A_TIME": 300,
    }.items():
        monkeypatch.setattr(kernel, name, size)
    rng = np.random.default_rng(k)
    indices = [
        rng.permutation(700)[:n].astype(np.int32)
        for n in [0, 601, *rng.integers(0, 20, 400)]
    ]
    values = [rng.uniform(0, 3, len(term_ids)) for term_ids in indices]
    affinities = kernel.term_affinities(rng.gamma(1, 5, (k, 700)) + 1 / k)
    expected, actual = np.zeros((2, k, 700))
    for term_ids, weights in zip(indices, values):
        if len(term_ids):
            document = affinities[:, term_ids], weights, np.array([len(term_ids)])
            expected[:, term_ids] += kernel._expected_topic_counts(
                *document, kernel._infer_mixtures(*document)
            )

    blocks = list(
        kernel.packed_blocks(
            pa.table({"indices": indices, "values": values}).to_batches(50)
        )
    )
    kernel.add_expected_counts(actual, pa.concat_batches(blocks), affinities)
    assert len(blocks) < len(indices) / 8
    assert actual == pytest.approx(expected, rel=1e-9)


def test_topic_distributions_match_mllib_after_save_and_load(spark, work_dir):
    rng = random.Random(3)
    term_lists = [
        rng.choices(THEMES["xyz"[i % 3]], k=12) + rng.choices(THEMES["x"], k=i % 5)
        for i in range(90)
    ]
    documents_df = make_df(
        spark, list(enumerate(term_lists)), "id int, terms array<string>"
    )
    vocabulary = Vocabulary.fit(documents_df)
    vectors_df = vocabulary.with_vectors(documents_df, weighted=True)
    lda = LDA(
        k=3,
        seed=1,
        learningOffset=1.0,
        subsamplingRate=1.0,
        optimizeDocConcentration=False,
    ).fit(vectors_df)
    TopicModel(vocabulary, lda.topicsMatrix().toArray().T - 1 / 3, weighted=True).save(
        Folder(spark, work_dir)
    )

    expected = {
        row.id: row.topicDistribution.toArray()
        for row in lda.transform(vectors_df).collect()
    }
    for row in (
        TopicModel.load(Folder(spark, work_dir))
        .transform(documents_df, "terms")
        .collect()
    ):
        assert row.topic_weights == pytest.approx(expected.pop(row.id), abs=0.02)
    assert not expected


def test_topic_coherence_is_mean_npmi_within_each_language(spark, tmp_path):
    posts = [
        *TABLES["posts"],
        make_post("xa ya http://link.example rare"),
        make_post("too few words", lang="en"),
    ]
    data_dir = write_tables(
        tmp_path, posts=posts, stop_words=[("the", "pt"), ("xa", "en")]
    )
    documents = [
        set(row["tweet"].split())
        for row in posts
        if row["lang"] == "pt" and row["tweet"] is not None
    ]

    def npmi(*pair: str) -> float:
        p_x, p_y, p_xy = (
            mean(set(words) <= document for document in documents)
            for words in (pair[:1], pair[1:], pair)
        )
        return math.log(p_xy / p_x / p_y) / -math.log(p_xy) if p_xy else -1

    report = sorted(collect_rows(topics.topic_coherence(spark, data_dir)))
    assert [row[:4] for row in report] == [
        ("pt", topic, len(documents), 60) for topic in range(3)
    ]
    for *_, words, _, coherence in report:
        assert coherence == pytest.approx(
            mean(npmi(*pair) for pair in combinations(words, 2))
        )


def test_topic_refresh_decays_counts_per_day_not_per_batch(spark, work_dir):
    annotator = Annotator(
        make_df(spark, [], "form string, lemma string"),
        make_df(spark, [], "word string, lang string"),
    )
    job = TopicRefresh(
        Folder(spark, work_dir),
        annotator,
        GroupedTopics(k=1, iterations=1),
        daily_retention=0.5,
    )
    for batch_id, (word, day) in enumerate([("old", 0), ("new", 2), ("new", 2)]):
        job.process(
            make_df(spark, [make_post(word, polled=day * 86_400)], POLLED_POST_SCHEMA),
            batch_id,
        )
    assert_same_rows(job.model(), [("old", [0.25]), ("new", [2.0])])


def test_posts_with_same_theme_share_dominant_topic(spark, themed):
    output_rows = collect_rows(topics.post_topics(spark, themed))
    topics_by_theme = defaultdict(set)
    weights_by_tweet = {}
    assert len(output_rows) == len(TABLES["posts"])
    for _, tweet, weights, dominant_topic in output_rows:
        assert weights_by_tweet.setdefault(tweet, weights) == weights
        if tweet in (None, "", "#1 #2 the"):
            assert (weights, dominant_topic) == (None, None)
        else:
            assert (sum(weights), weights.index(max(weights))) == (
                pytest.approx(1),
                dominant_topic,
            )
            topics_by_theme[tweet[-2]].add(dominant_topic)
    assert sorted(map(sorted, topics_by_theme.values())) == [[0], [1], [2]]


def test_daily_topic_counts_sum_to_post_counts(spark, themed):
    expected = Counter()
    actual = Counter()
    share_totals = Counter()
    for row in TABLES["posts"][:-3]:
        expected[
            brute_force.time_of(row["date"]).date(),
            brute_force.classify_sentiment(row["tweet"], POLARITY),
        ] += 1
    for day, _, label, n_rows, day_share in collect_rows(
        topics.topic_sentiment_daily(spark, themed)
    ):
        actual[day, label] += n_rows
        share_totals[day] += day_share
    assert actual == expected
    assert list(share_totals.values()) == pytest.approx([1] * len(share_totals))


def test_topics_per_keyword_skips_low_volume_keywords(spark, themed):
    top_terms = collect_rows(topics.topics_per_keyword(spark, themed))
    assert {(keyword, n_docs) for keyword, _, _, n_docs, _, _ in top_terms} == {
        ("#1", 602)
    }
    assert_themes_found(
        [(topic, rank, term, weight) for _, topic, rank, _, term, weight in top_terms]
    )


def test_sharding_corpus_does_not_change_model(spark):
    term_lists = [row["tweet"].split() for row in make_themed_posts(60)[:60]]
    rows = [("hot", words) for words in term_lists] + [
        ("quiet", term_lists[0]),
        ("quiet", []),
    ]
    documents_df = make_df(spark, rows, "corpus string, words array<string>")
    model = GroupedTopics(iterations=3)
    unsharded = Corpora(documents_df)
    sharded = Corpora(documents_df, words_per_shard=200)
    assert (
        unsharded.n_split,
        sharded.n_split,
        Corpora(documents_df, min_shards=4).n_split,
    ) == (0, 1, 2)
    assert_same_rows(
        model.top_words(model.fit(sharded), 5), model.top_words(model.fit(unsharded), 5)
    )


def test_too_few_topics_score_worse_on_held_out_posts(spark, themed):
    scores_df = topics.choose_topic_count(spark, themed, counts=(2, 3))
    assert_same_rows(scores_df.select("n_topics", "is_best"), [(2, False), (3, True)])


def test_topic_refresh_recovers_themes_across_restarts(spark, tmp_path):
    assert_themes_found(
        collect_rows(
            Arrivals(spark, TABLES, tmp_path).run(streams.stream_topic_refresh, "posts")
        )
    )


def test_topic_report_handles_vocabulary_smaller_than_top_n(spark, tmp_path):
    report = collect_rows(
        topics.topic_report(
            spark, write_tables(tmp_path, posts=[make_post("solo")]), iterations=2
        )
    )
    assert_same_rows(report, [(topic, [0], [1.0], ["solo"]) for topic in range(3)])


def test_posts_without_words_have_no_topics(spark, tmp_path):
    data_dir = write_tables(tmp_path, posts=[make_post(None), make_post("123")])
    assert topics.topic_report(spark, data_dir).isEmpty()
    assert_same_rows(
        topics.post_topics(spark, data_dir),
        [("1", None, None, None), ("1", "123", None, None)],
    )
