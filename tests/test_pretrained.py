"""Neural inference, through a tiny ONNX model. The texts and word weights are made up for the test."""

import math
from pathlib import Path

import pytest

from tagtide.models import pretrained
from tagtide.sources.folders import Folder
from tests.support import assert_same_rows, make_df
from tests.tiny_onnx_model import write_model


@pytest.fixture
def model_dir(spark, tmp_path: Path) -> str:
    write_model({"good": 2, "bad": -3}, Folder(spark, str(tmp_path)))
    return str(tmp_path)


def test_confidence_is_the_softmax_of_the_logits(spark, model_dir):
    texts_df = make_df(
        spark, [("so GOOD",), ("",), ("good but bad, really",), (None,)], "tweet string"
    ).coalesce(1)

    def max_softmax(*logits: float) -> float:
        return math.exp(max(logits)) / sum(map(math.exp, logits))

    expected = [
        ("so GOOD", "positive", max_softmax(-2, 0.5, 2)),
        ("", "neutral", max_softmax(0, 0.5, 0)),
        ("good but bad, really", "negative", max_softmax(1, 0.5, -1)),
        (None, None, None),
    ]
    assert_same_rows(
        pretrained.PretrainedSentiment(spark, model_dir).classify(texts_df), expected
    )


def test_text_longer_than_window_is_not_truncated(spark, model_dir):
    texts_df = make_df(spark, [("good " * 7 + "bad " * 30,)], "tweet string")
    assert (
        pretrained.PretrainedSentiment(spark, model_dir, window=8)
        .classify(texts_df)
        .first()
        .label
        == "negative"
    )


def test_rejects_oversized_model(spark, model_dir, monkeypatch):
    monkeypatch.setattr(pretrained, "MAX_MODEL_BYTES", 10)
    with pytest.raises(ValueError):
        pretrained.PretrainedSentiment(spark, model_dir)
