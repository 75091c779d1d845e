"""Test the part-of-speech tagger: held-out accuracy against a baseline, model persistence and sentence context."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
from tagtide.models.tagger import with_sentence_context
from tagtide.plans import annotation
from tagtide.sources.folders import Folder
from tests.odd_rows import make_post
from tests.support import assert_same_rows, collect_rows, write_tables


def test_tagger_beats_most_frequent_tag_baseline_and_tags_posts(
    spark, large_sample, large_rows, tmp_path, work_dir
):
    tagged = annotation.train_pos_tagger(spark, large_sample, work_dir).collect()
    assert_same_rows([row[:4] for row in tagged], large_rows["tagged_words"])
    tag_counts = defaultdict(Counter)
    for row in tagged:
        assert row.held_out == (row.sentence_id % 5 == 0)
        if row.tag is not None and not row.held_out:
            tag_counts[row.word.lower()][row.tag] += 1
    most_frequent_tags = {
        word: max(sorted(tags), key=tags.get) for word, tags in tag_counts.items()
    }
    held_out = [row for row in tagged if row.held_out and row.tag is not None]
    accuracy = mean(row.predicted == row.tag for row in held_out)
    baseline = mean(
        most_frequent_tags.get(row.word.lower(), "NN") == row.tag for row in held_out
    )
    assert accuracy > baseline
    metrics = (Folder(spark, work_dir) / "evaluation").read_settings()
    assert metrics == pytest.approx(
        {"accuracy": accuracy, "baseline_accuracy": baseline}
    )

    sentence = sorted(
        row for row in tagged if row.sentence_id == max(held_out).sentence_id
    )
    posts_dir = write_tables(
        tmp_path / "posts",
        posts=[make_post(" ".join(row.word for row in sentence)), make_post(None)],
    )
    expected = [("1", row.word_no, row.word, row.predicted) for row in sentence]
    assert_same_rows(
        annotation.tag_post_words(spark, posts_dir, f"{work_dir}/model"), expected
    )


def test_tagger_without_training_data_predicts_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tagged_words=[(5, 1, "held", "NN"), (1, 1, "untagged", None)]
    )
    assert (
        collect_rows(annotation.train_pos_tagger(spark, data_dir).select("predicted"))
        == [(None,)] * 2
    )


def test_context_includes_adjacent_words_throughout_very_long_sentence(spark):
    words = spark.range(1, 25_001).selectExpr(
        "1 AS sentence_id", "int(id) AS word_no", "string(id) AS word"
    )
    expected = [
        (n, str(n - 1) if n > 1 else None, str(n + 1) if n < 25_000 else None)
        for n in range(1, 25_001)
    ]
    assert_same_rows(
        with_sentence_context(words).select("word_no", "previous", "following"),
        expected,
    )
