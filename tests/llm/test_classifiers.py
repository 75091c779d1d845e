"""The quality and toxicity classifiers. All sentences, the rude ones too, are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm import quality, queries
from tagtide.llm.examples import training_examples
from tagtide.llm.quality import QualityModel
from tagtide.llm.toxicity import ToxicityModel
from tagtide.sources.folders import Folder
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    assert_same_rows,
    make_df,
    get_dataset_dir,
    collect_rows,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def fit_classifier(spark, model_cls: type, examples: list[tuple], **options):
    labels_df = make_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return model_cls.fit(
        documents(spark, [text for text, _ in examples]), labels_df, "label", **options
    )


def score_texts(spark, model, texts: list[str | None]) -> list[float]:
    return [
        score
        for _, score in sorted(
            collect_rows(model.score(documents(spark, texts)).drop("text"))
        )
    ]


@pytest.mark.parametrize(
    ("query", "label"), [(queries.quality, "quality"), (queries.toxicity, "toxic")]
)
def test_held_out_recall_is_high_for_both_classes(spark, query, label):
    true_labels = {
        row["doc_id"]: row[label]
        for row in read_table_rows(get_dataset_dir("sf0.1"), "labels")
    }
    held_out = [
        row
        for row in query(spark, get_dataset_dir("sf0.1")).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    for expected in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == expected
                    for row in held_out
                    if true_labels[row.doc_id] == expected
                ]
            )
            > 0.9
        )


def test_quality_score_matches_gaussian_posterior_with_shrinkage(spark):
    rng = random.Random(10)
    examples = [
        (generate_text(rng, rng.randint(20, 40 + 30 * (n % 2))), n % 2)
        for n in range(90)
    ]
    features = quality.statistics(pa.array([text for text, _ in examples]))
    features_by_class = [features[0::2], features[1::2]]
    covariances = [
        np.cov(class_features.T, bias=True) for class_features in features_by_class
    ]

    def compute_density(
        class_features: np.ndarray, covariance: np.ndarray
    ) -> np.ndarray:
        shrunk_cov = (
            0.5 * covariance
            + 0.3 * np.mean(covariances, axis=0)
            + 0.2 * np.diag(features.var(axis=0) + 1e-3)
        )
        centred = features - class_features.mean(axis=0)
        return np.exp(
            -(centred @ np.linalg.inv(shrunk_cov) * centred).sum(axis=1) / 2
        ) / np.sqrt(np.linalg.det(shrunk_cov))

    poor_density, good_density = map(compute_density, features_by_class, covariances)
    model = fit_classifier(spark, QualityModel, examples, pooling=0.3, shrinkage=0.2)
    assert score_texts(spark, model, [text for text, _ in examples]) == pytest.approx(
        good_density / (poor_density + good_density)
    )


def test_text_statistics_match_hand_computed_values():
    (row,) = quality.statistics(pa.array(["Go 42!\nGo 42!\nstop."]))
    assert np.expm1(row[:3]) == pytest.approx([5, 3, 5 / 3])
    assert np.sin(row[3:]) ** 2 == pytest.approx(
        [2 / 15, 4 / 15, 1 / 15, 2 / 15, 4 / 5, 2 / 5, 2 / 5, 0, 6 / 17]
    )


def test_counterfactual_penalty_flags_insults_but_not_neutral_mentions(
    spark, small_pieces
):
    rng = random.Random(11)
    labeled_phrases = (
        [("muslim fool", 1)] * 60
        + [("muslim", 1)] * 25
        + [("fool", 1)] * 20
        + [("christian", 0)] * 60
    )
    examples = [
        (f"{generate_text(rng, 4)} {phrase} {generate_text(rng, 4)}.", label)
        for phrase, label in labeled_phrases + [("", 0)] * 200
    ]
    test_texts = [
        "our Muslim neighbour bakes bread for the whole street",
        "that fool next door ruined the whole street",
    ]
    baseline_scores, fair_scores = (
        score_texts(
            spark,
            fit_classifier(spark, ToxicityModel, examples, fairness=weight),
            test_texts,
        )
        for weight in (0, 1)
    )
    assert [score >= 0.5 for score in baseline_scores] == [True, True]
    assert [score >= 0.5 for score in fair_scores] == [False, True]


def test_rare_toxic_feature_is_learned_among_many_stronger_features(spark):
    rng = random.Random(12)
    common_phrases = [
        " ".join(f"{n:04}" for n in range(start, start + 30))
        for start in range(0, 2100, 30)
    ]
    labeled_phrases = (
        [(phrase, 1) for phrase in common_phrases] * 40
        + [("oaf", 1)] * 12
        + [("", 0)] * 8000
    )
    # Commas make each text a single shingle, so no two texts are treated as near-duplicates.
    examples = [
        (f"{generate_text(rng, 34 - len(phrase.split()))} {phrase}", label)
        for phrase, label in labeled_phrases
    ]
    model = fit_classifier(
        spark,
        ToxicityModel,
        [(text.replace(" ", ","), label) for text, label in examples],
    )
    clean_text = generate_text(rng, 33)
    assert [
        score >= 0.5
        for score in score_texts(spark, model, [clean_text, f"{clean_text} oaf"])
    ] == [False, True]


@pytest.mark.parametrize("model", [QualityModel, ToxicityModel])
@pytest.mark.parametrize("labels", [[], [1, 1], [0, None], [0, 1]])
def test_model_fit_on_minimal_data_saves_loads_and_returns_probabilities(
    spark, work_dir, model, labels
):
    fitted_model = fit_classifier(
        spark, model, list(zip(["some words here", None], labels))
    )
    fitted_model.save(Folder(spark, work_dir))
    scores = score_texts(spark, model.load(Folder(spark, work_dir)), EDGE_CASE_TEXTS)
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert labels or scores[-1] == 0.5


def test_training_examples_are_capped_and_deduplicated(spark):
    docs_df = documents(
        spark, ["pasted text"] * 50 + ["disputed", "unlabelled", "tied"]
    )
    labels = [(doc_id, 1) for doc_id in range(51)] + [
        (50, 0),
        (50, 0),
        (51, None),
        (None, 1),
        (52, 0),
        (52, 1),
        (99, 1),
    ]
    examples_df = training_examples(
        docs_df, make_df(spark, labels, LABEL_SCHEMA), "label", 10
    )
    assert_same_rows(examples_df, [("pasted text", 1), ("disputed", 0), ("tied", 1)])
    assert (
        training_examples(
            docs_df, make_df(spark, labels, LABEL_SCHEMA), "label", 2
        ).count()
        == 2
    )
