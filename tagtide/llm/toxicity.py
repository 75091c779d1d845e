"""A toxicity classifier regularised to reduce bias against identity terms.

Abuse often targets identity groups, so a naive classifier learns that mentioning one is toxic, and then
flags neutral sentences about it. Here every labelled text containing an identity term is paired with a
counterfactual that substitutes other terms from the same category, and training penalises the squared
difference between the pair's logits (counterfactual logit pairing). See Garg et al., "Counterfactual
Fairness in Text Classification through Robustness" (2019).

The model is a logistic regression on words and word prefixes, which approximate stems.
"""

import random
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg

from tagtide.llm.corpus import total_text_bytes
from tagtide.llm.examples import sigmoid, training_examples
from tagtide.llm.parcels import bucket_count, merge_incrementally, shuffle_records
from tagtide.llm.ragged import to_list_array
from tagtide.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    apply_in_chunks,
    combine_hashes,
    chunk_batches,
)
from tagtide.sources.folders import Folder

# Neutral identity terms, one category per row. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "mexicans",
        "refugees",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
)

_PREFIX_BYTES = (4, 5, 6, 7, 8)
_BUCKET_TEXT_BYTES = 4 * 1024 * 1024
# Critical value of the G-test for independence of feature and label, at p = 0.0001.
_MIN_G_STATISTIC = 15.1
_FEATURE_COUNT_SCHEMA = pa.schema(
    [("feature", pa.uint64()), ("n_all", pa.int64()), ("n_toxic", pa.int64())]
)
_VECTOR_TYPE = "array<struct<column int, value float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes and model weights: one weight per feature, then one for text length and one for the intercept."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        fairness: float = 1.0,
        l2_penalty: float = 0.3,
        max_examples: int = 30_000,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` documents that ``labels`` marks as toxic (1) or not (0).

        Spark counts all their features and selects those significantly associated with toxicity.
        ``fairness`` scales the counterfactual penalty and ``l2_penalty`` the L2 regularisation. With no
        training examples, every text scores 0.5.
        """
        examples = training_examples(docs, labels, label_col, max_examples)
        selected_features = _select_features(examples)
        # Always include identity terms: each needs its own weight for the penalty to equalise their logits.
        identity_features = _extract_features(
            pa.array([" ".join(terms) for terms in identity_terms], pa.string())
        )[0]
        features = pd.Index(np.union1d(selected_features, identity_features))
        swap_identities = _identity_swapper(identity_terms)

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                originals, counterfactuals = swap_identities(chunk["text"])
                delta = _vectorize(originals, features).minus(
                    _vectorize(counterfactuals, features)
                )
                columns = [
                    chunk["label"],
                    _vectorize(chunk["text"], features).to_arrow(),
                    delta.to_arrow(),
                ]
                yield pa.record_batch(columns, ["label", "vector", "change"])

        table = examples.mapInArrow(
            vectorize_batches,
            f"label int, vector {_VECTOR_TYPE}, change {_VECTOR_TYPE}",
        ).toArrow()
        vectors, deltas = (
            _Sparse.from_arrow(table[name], len(features) + 2)
            for name in ("vector", "change")
        )
        return cls(
            features.to_numpy(),
            _fit_logistic_regression(
                vectors, table["label"].to_numpy(), deltas, fairness, l2_penalty
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is toxic. Texts with no words are scored by the intercept alone."""
        features = pd.Index(self.features)
        weights = self.weights

        @arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return apply_in_chunks(
                lambda chunk: pa.array(
                    sigmoid(_vectorize(chunk, features).times(weights))
                ),
                texts,
            )

        return docs.withColumn("score", predict_toxicity("text"))

    def save(self, folder: Folder) -> None:
        folder.write_settings(
            {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Folder) -> "ToxicityModel":
        settings = folder.read_settings()
        return cls(
            np.array(settings["features"], np.uint64), np.array(settings["weights"])
        )


def _identity_swapper(
    categories: Sequence[Sequence[str]],
) -> Callable[[pa.Array], tuple[pa.Array, pa.Array]]:
    """Build a function returning lowercased texts and their counterfactuals, both null where no identity term occurs."""
    substitutes = {
        term.lower(): [other for other in terms if other != term]
        for terms in categories
        if terms[1:]
        for term in terms
    }
    pattern = rf"\b(?:{'|'.join(map(re.escape, sorted(substitutes, key=len, reverse=True)))})\b"

    def make_counterfactual(text: str) -> str:
        choose = random.Random(text).choice
        return re.sub(pattern, lambda match: choose(substitutes[match[0]]), text)

    def swap_identities(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        lowercased = pc.utf8_lower(texts)
        is_candidate = (
            pc.match_substring_regex(lowercased, pattern.replace(r"\b", ""))
            if substitutes
            else False
        )
        originals = pc.if_else(is_candidate, lowercased, None)
        return originals, pa.array(
            [text and make_counterfactual(text) for text in originals.to_pylist()],
            pa.string(),
        )

    return swap_identities


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of each word and word prefix, and the word count per row."""
    words = Words(pc.utf8_lower(texts.cast(pa.string())), NOT_ALPHANUMERIC)
    hashes, rows = [words.hashes], [words.owner]
    for length in _PREFIX_BYTES:
        word_indices = np.flatnonzero(words.lengths > length)
        hashes.append(
            words.hash_bytes(
                words.starts[word_indices], np.full(len(word_indices), length)
            )
        )
        rows.append(words.owner[word_indices])
    return np.concatenate(hashes), np.concatenate(rows), words.counts


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select all features over-represented in toxic examples, using a G-test on document frequencies."""
    n_buckets = bucket_count(
        examples.sparkSession, total_text_bytes(examples), _BUCKET_TEXT_BYTES
    )
    toxic_rate = examples.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.uint64)

    def sum_counts(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("feature", use_threads=False).aggregate(
            [("n_all", "sum"), ("n_toxic", "sum")]
        )
        return sums.rename_columns(_FEATURE_COUNT_SCHEMA.names)

    def count_features(chunk: pa.RecordBatch) -> tuple[pa.Table, np.ndarray]:
        hashes, rows, _ = _extract_features(chunk["text"])
        is_first = ~pd.Index(combine_hashes(hashes, rows)).duplicated()
        labels = chunk["label"].to_numpy()[rows[is_first]]
        counts = sum_counts(
            pa.table(
                [hashes[is_first], np.ones_like(labels), labels],
                _FEATURE_COUNT_SCHEMA.names,
            )
        )
        return counts, counts["feature"].to_numpy() % n_buckets

    def filter_significant(_: int, batches: Iterator[pa.RecordBatch]) -> pa.Table:
        features, n_all, n_toxic = (
            column.to_numpy()
            for column in merge_incrementally(batches, sum_counts).columns
        )
        observed = np.stack([n_toxic, n_all - n_toxic])
        expected = np.outer([toxic_rate, 1 - toxic_rate], n_all)
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        table = pa.table({"feature": features.view(np.int64)})
        return table.filter((n_toxic > expected[0]) & (g_statistic >= _MIN_G_STATISTIC))

    significant = shuffle_records(
        examples,
        n_buckets,
        _FEATURE_COUNT_SCHEMA,
        count_features,
        filter_significant,
        "feature bigint",
    )
    return significant.toArrow()["feature"].to_numpy().view(np.uint64)


@dataclass(frozen=True)
class _Sparse:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def summed(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> "_Sparse":
        flat_indices, inverse = np.unique(
            rows * shape[1] + columns, return_inverse=True
        )
        sums = np.bincount(inverse, values)
        return cls(
            *np.divmod(flat_indices[sums != 0], shape[1]), sums[sums != 0], shape
        )

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray, n_columns: int) -> "_Sparse":
        arrays = [pc.list_parent_indices(vectors), *pc.list_flatten(vectors).flatten()]
        return cls(*(array.to_numpy() for array in arrays), (len(vectors), n_columns))

    def to_arrow(self) -> pa.ListArray:
        entries = pa.record_batch(
            {
                "column": self.columns.astype(np.int32),
                "value": self.values.astype(np.float32),
            }
        )
        return to_list_array(self.rows, entries.to_struct_array(), self.shape[0])

    def minus(self, other: "_Sparse") -> "_Sparse":
        array_pairs = (
            (self.rows, other.rows),
            (self.columns, other.columns),
            (self.values, -other.values),
        )
        return self.summed(*map(np.concatenate, array_pairs), self.shape)

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], minlength=self.shape[0]
        )


def _vectorize(texts: pa.Array, features: pd.Index) -> _Sparse:
    """Encode each text as ``log(1 + count)`` of each feature, its word count, and a constant 1 for the intercept."""
    hashes, rows, n_words = _extract_features(texts)
    columns = features.get_indexer(hashes)
    is_known = columns >= 0
    text_indices = np.arange(len(texts))
    counts = _Sparse.summed(
        np.concatenate([rows[is_known], text_indices, text_indices]),
        np.concatenate(
            [
                columns[is_known],
                np.repeat([len(features), len(features) + 1], len(texts)),
            ]
        ),
        np.concatenate([np.ones(is_known.sum()), n_words, np.ones(len(texts))]),
        (len(texts), len(features) + 2),
    )
    return _Sparse(counts.rows, counts.columns, np.log1p(counts.values), counts.shape)


def _fit_logistic_regression(
    vectors: _Sparse,
    labels: np.ndarray,
    deltas: _Sparse,
    fairness: float,
    l2_penalty: float,
) -> np.ndarray:
    """Find the weights that minimise log loss plus the fairness and L2 penalties, using damped Newton steps."""

    def penalty_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            fairness * deltas.transposed().times(deltas.times(weights))
            + l2_penalty * weights
        )

    def loss(weights: np.ndarray) -> float:
        logits = vectors.times(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + weights @ penalty_gradient(weights) / 2

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(vectors.times(weights))
        return _conjugate_gradients(
            lambda step: vectors.transposed().times(
                probs * (1 - probs) * vectors.times(step)
            )
            + penalty_gradient(step),
            vectors.transposed().times(labels - probs) - penalty_gradient(weights),
        )

    weights = np.zeros(vectors.shape[1])
    while True:
        step, prev_loss = newton_step(weights), loss(weights)
        while (new_loss := loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= 1e-4 * prev_loss:
            return weights


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` for a positive definite linear operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        if residual @ residual <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual @ residual / (direction @ product)
        solution = solution + step_size * direction
        prev_residual = residual
        residual = residual - step_size * product
        direction = (
            residual
            + (residual @ residual) / (prev_residual @ prev_residual) * direction
        )
    return solution
