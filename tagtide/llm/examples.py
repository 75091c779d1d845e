"""Select labelled training examples for text classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from tagtide.llm.corpus import Corpus, join_one_to_one
from tagtide.llm.words import Words, apply_in_chunks
from tagtide.operators.joins import lookup_join
from tagtide.staging import materialize

_SHINGLE_WORDS = 5


def training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text, label`` for up to ``max_examples`` documents with a binary (0/1) label in ``label_col``.

    Null labels and ids are ignored. Multiple labels for a document are resolved by majority vote, with
    ties going to 1. Texts are deduplicated by MinHash and label, so that exact or near duplicates of
    one page cannot dominate its class. If more than ``max_examples`` remain, they are sampled by key hash.
    """

    @arrow_udf("bigint")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(_min_shingle_hashes, texts)

    corpus = Corpus(docs)
    majority_labels = labels.groupBy("doc_id").agg(
        (avg(col(label_col).cast("double")) >= 0.5).cast("int").alias("label")
    )
    labelled = lookup_join(
        corpus.select("doc_id", "text"), majority_labels.dropna(), ["doc_id"]
    )
    minhashes = labelled.select("key", "label", compute_minhash("text").alias("family"))
    deduplicated = minhashes.groupBy("family", "label").agg(F.min("key").alias("key"))
    sampled = (
        deduplicated.select("key", "label")
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    return materialize(
        join_one_to_one(corpus.texts, sampled, "key").select("text", "label")
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    words = Words(texts, lower=True)
    starts, sizes = words.windows(_SHINGLE_WORDS)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, words.owner[starts], words.hash_runs(starts, sizes).view(np.int64)
    )
    return pa.array(min_hashes)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
