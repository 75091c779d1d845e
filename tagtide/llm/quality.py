"""Text quality classification from surface features, using regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk towards
the pooled covariance and a diagonal matrix, which keeps it invertible and the tails well behaved when a
class is small or a feature is constant. See Friedman, "Regularized Discriminant Analysis" (1989).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tagtide.llm.examples import sigmoid, training_examples
from tagtide.llm.ragged import segment_ids
from tagtide.llm.words import Words, apply_in_chunks, combine_hashes, chunk_batches
from tagtide.sources.folders import Folder

_PROSE_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION))),
}
STATISTICS = (
    "words",
    "word_length",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: three log-scaled sizes, then arcsine-square-root ratios."""
    words, lines = Words(texts), Words(texts, b"\n\r")
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(words.total(words.lengths), 1)
    sizes = [
        words.counts,
        n_bytes / n_words,
        words.counts / np.maximum(lines.counts, 1),
    ]

    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = np.frombuffer(words.data.translate(class_lookup), np.uint8)
    match_positions = np.flatnonzero(byte_classes)
    text_indices = segment_ids(
        np.diff(np.searchsorted(match_positions, words.starts[words.bounds]))
    )
    ratios = [
        np.bincount(
            text_indices[byte_classes[match_positions] == class_id],
            minlength=len(texts),
        )
        / n_bytes
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    codes = pd.factorize(combine_hashes(words.hashes, words.owner))[0]
    occurrences = np.bincount(codes)[codes]
    max_occurrences = np.zeros(len(texts), np.int64)
    np.maximum.at(max_occurrences, words.owner, occurrences)
    trigrams = words.hash_runs(np.arange(len(words)), np.minimum(words.left, 3))
    ratios += [
        words.total(words.lengths <= 3) / n_words,
        max_occurrences / n_words,
        words.total(1 - 1 / occurrences) / n_words,
        words.total(_is_repeat(trigrams, words)) / n_words,
        lines.total(_is_repeat(lines.hashes, lines) * lines.lengths)
        / np.maximum(lines.total(lines.lengths), 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.arcsin(np.sqrt(ratios))])


def _is_repeat(hashes: np.ndarray, words: Words) -> np.ndarray:
    return pd.Index(combine_hashes(hashes, words.owner)).duplicated()


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier with a mean, inverse Cholesky factor and constant per class (low quality first).

    The factors are precomputed, so a text's Mahalanobis distance takes one triangular matrix
    product. The constant is the log prior minus half the log determinant of the covariance.
    """

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        pooling: float = 0.1,
        shrinkage: float = 0.05,
        max_examples: int = 50_000,
    ) -> "QualityModel":
        """Fit on at most ``max_examples`` documents labelled high (1) or low (0) quality in ``labels``.

        ``pooling`` and ``shrinkage`` weight the pooled covariance and the overall feature variances,
        respectively, in each class covariance. If either class has no examples, every text with words
        is scored with the Laplace-smoothed proportion of high-quality examples.
        """
        moments = _moments(training_examples(docs, labels, label_col, max_examples))
        counts = moments[:, 0, 0]
        log_priors = np.log((counts + 1) / (counts.sum() + 2))
        if not counts.all():
            return cls(
                np.zeros_like(moments[:, 0, 1:]),
                np.zeros_like(moments[:, 1:, 1:]),
                log_priors,
            )

        covariances = np.stack(
            [_covariance(class_moments) for class_moments in moments]
        )
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(np.diag(_covariance(moments.sum(axis=0))) + 1e-3)
        factors = np.linalg.cholesky(
            (1 - pooling - shrinkage) * covariances
            + pooling * pooled
            + shrinkage * diagonal
        )
        half_log_determinants = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(
            axis=1
        )
        return cls(
            moments[:, 0, 1:] / counts[:, None],
            np.linalg.inv(factors),
            log_priors - half_log_determinants,
        )

    def probability_of(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(
                lambda chunk: _probabilities(chunk, *parameters), texts
            )

        parameters = self.means, self.inverse_factors, self.constants
        return predict_quality(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column computed by :meth:`probability_of`."""
        return docs.withColumn("score", self.probability_of("text"))

    def save(self, folder: Folder) -> None:
        folder.write_settings(
            {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Folder) -> "QualityModel":
        return cls(
            **{
                name: np.array(values)
                for name, values in folder.read_settings().items()
            }
        )


def _probabilities(
    texts: pa.Array,
    means: np.ndarray,
    inverse_factors: np.ndarray,
    constants: np.ndarray,
) -> pa.Array:
    features = statistics(texts)
    whitened = (features - means[:, None]) @ inverse_factors.transpose(0, 2, 1)
    low_quality_score, high_quality_score = (
        constants[:, None] - (whitened**2).sum(axis=2) / 2
    )
    return pa.array(
        np.where(features[:, 0] > 0, sigmoid(high_quality_score - low_quality_score), 0)
    )


def _moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of ``(1, *statistics)`` per class, giving counts, sums and sums of products."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features, labels = (
                np.insert(statistics(chunk["text"]), 0, 1, axis=1),
                chunk["label"].to_numpy(),
            )
            sums = np.stack(
                [
                    features[labels == label].T @ features[labels == label]
                    for label in (0, 1)
                ]
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for cell, value in (
        examples.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        moments.flat[cell] = value
    return moments


def _covariance(moments: np.ndarray) -> np.ndarray:
    averages = moments / moments[0, 0]
    return averages[1:, 1:] - np.outer(averages[0, 1:], averages[0, 1:])
