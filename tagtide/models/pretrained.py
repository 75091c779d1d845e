"""Sentiment classification with a user-supplied pretrained neural model."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tagtide.kernels.neural import TextClassifier

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
MAX_MODEL_BYTES = 900 * 1024 * 1024


class PretrainedSentiment:
    """A text classifier in the standard ONNX export layout; requires ``onnxruntime`` and ``tokenizers``.

    ``model_dir`` must contain the ``MODEL_FILES``, and the config must define the labels in ``id2label``.
    ``window`` is the model's context window size in tokens.
    """

    def __init__(self, spark: SparkSession, model_dir: str, window: int = 128):
        files = spark.read.format("binaryFile").load(
            [f"{model_dir}/{name}" for name in MODEL_FILES]
        )
        n_bytes = files.agg(F.sum("length")).first()[0]
        if n_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"every task loads the model, and {n_bytes} bytes are more than {MAX_MODEL_BYTES}"
            )
        contents = {
            row.path.rpartition("/")[2]: bytes(row.content) for row in files.collect()
        }
        model, tokenizer, config = (contents[name] for name in MODEL_FILES)
        id2label = json.loads(config)["id2label"]
        self.labels = [id2label[str(index)].lower() for index in range(len(id2label))]
        self._arguments = spark.sparkContext.broadcast(
            (model, tokenizer.decode(), window)
        )

    def classify(self, df: DataFrame, text_col: str = "tweet") -> DataFrame:
        """Add the predicted ``label`` of each full text and its probability, ``confidence``; both null for null text."""
        labels = self.labels
        broadcast_args = self._arguments

        @arrow_udf("label string, confidence double")
        def predict_sentiment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classifier = TextClassifier(*broadcast_args.value)
            for texts in batches:
                probabilities = classifier.probabilities(
                    texts.fill_null("").to_pylist(), len(labels)
                )
                predictions = [
                    pa.array(labels).take(probabilities.argmax(axis=1)),
                    probabilities.max(axis=1),
                ]
                yield pa.StructArray.from_arrays(
                    predictions, ["label", "confidence"], mask=texts.is_null()
                )

        return df.withColumn("_verdict", predict_sentiment(text_col)).select(
            *df.columns, "_verdict.*"
        )
