"""Executor-side variational inference kernels for LDA topic models (Blei, Ng and Jordan, 2003)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIXTURE_STEPS = 8
_MOST_SWEEPS = 12
# A mixture has converged when an update reassigns less than this fraction of the document to other topics.
_TOLERANCE = 1e-3
_CELLS_AT_A_TIME = 100_000
_ENTRIES_PER_BLOCK = 2**17
_ENTRIES_PACKED_TOGETHER = 2**21


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` with three recurrence steps followed by the asymptotic series."""
    shifted = values + 2.5
    return (shifted + 1 / (24 * shifted)) * np.exp(
        -1 / values - 1 / (values + 1) - 1 / (values + 2)
    )


def _topic_responsibilities(
    affinity: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the responsibility of each topic (row) for each token (column), given the rest of its document."""
    starts = np.cumsum(lengths) - lengths
    responsibilities = affinity / affinity.sum(axis=0)
    for _ in range(_MIXTURE_STEPS):
        mixtures = smoothing + np.add.reduceat(responsibilities, starts, axis=1)
        responsibilities = affinity * np.repeat(_exp_digamma(mixtures), lengths, axis=1)
        responsibilities /= responsibilities.sum(axis=0)
    return responsibilities


def refine_shard(
    documents: pa.Table,
    counts: pa.Table,
    topic_cols: list[str],
    smoothing: float,
    iterations: int,
) -> pa.Table:
    """Re-estimate the topic-term counts for one shard.

    ``documents`` has non-empty ``words``. ``counts`` has one row per term in the shard, plus a totals
    row with a null term. Each topic has a column with the shard's local count and a ``rest_<topic>``
    column with the other shards' count plus the prior.
    """
    terms = counts["term"].combine_chunks()
    totals_row = pc.index(terms.is_null(), True).as_py()
    term_ids = pc.index_in(
        pc.list_flatten(documents["words"]), value_set=terms
    ).to_numpy()
    lengths = pc.list_value_length(documents["words"]).to_numpy()
    local_counts = np.stack([counts[topic].to_numpy() for topic in topic_cols])
    other_counts = np.stack(
        [counts[f"rest_{topic}"].to_numpy() for topic in topic_cols]
    )
    for _ in range(iterations):
        affinity = _exp_digamma(local_counts + other_counts)
        affinity /= affinity[:, [totals_row]]
        responsibilities = _topic_responsibilities(
            affinity.take(term_ids, axis=1), lengths, smoothing
        )
        local_counts = np.stack(
            [
                np.bincount(term_ids, weights=row, minlength=len(terms))
                for row in responsibilities
            ]
        )
        local_counts[:, totals_row] = local_counts.sum(axis=1)
    return pa.table(
        {name: counts[name] for name in ("corpus", "shard", "term")}
        | dict(zip(topic_cols, local_counts))
    )


def term_affinities(topic_term_counts: np.ndarray) -> np.ndarray:
    """Compute ``exp(E[log beta])`` for each topic (row) and term (column) from smoothed topic-term counts."""
    return _exp_digamma(topic_term_counts) / _exp_digamma(
        topic_term_counts.sum(axis=1, keepdims=True)
    )


def packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack non-empty sparse vectors (``indices`` and ``values``) into blocks, bucketed by length.

    A block's ``terms`` and ``weights`` are matrices with one column per document, padded with zero-weight entries.
    """
    buffer, n_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        n_entries += len(batch) + len(batch["indices"].flatten())
        if n_entries >= _ENTRIES_PACKED_TOGETHER:
            yield from _blocks(pa.concat_batches(buffer))
            buffer, n_entries = [], 0
    if buffer:
        yield from _blocks(pa.concat_batches(buffer))


def _blocks(vectors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(vectors["indices"]).fill_null(0).to_numpy()
    terms = vectors["indices"].flatten().to_numpy()
    weights = vectors["values"].flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    # Round lengths up to three significant bits to limit the number of buckets and keep padding under 25%.
    bucket_widths = 2 ** np.maximum(np.frexp(lengths)[1] - 3, 0)
    padded_lengths = -(-lengths // bucket_widths) * bucket_widths
    for padded_length in np.unique(padded_lengths[padded_lengths > 0]):
        bucket_rows = np.flatnonzero(padded_lengths == padded_length)
        positions = np.arange(padded_length)[:, None]
        for rows in _split_into_chunks(
            bucket_rows, _ENTRIES_PER_BLOCK // padded_length
        ):
            entries = starts[rows] + np.minimum(positions, lengths[rows] - 1)
            padded_weights = np.where(positions < lengths[rows], weights[entries], 0.0)
            yield pa.record_batch(
                {
                    "n_documents": [len(rows)],
                    "terms": [terms[entries].tobytes()],
                    "weights": [padded_weights.tobytes()],
                }
            )


def _split_into_chunks(items: np.ndarray, max_size: int) -> list[np.ndarray]:
    return np.array_split(items, -(-len(items) // max(max_size, 1)))


def add_expected_counts(
    counts: np.ndarray, blocks: pa.RecordBatch, affinities: np.ndarray
) -> None:
    """Compute expected topic-term counts for :func:`packed_blocks` output and add them to ``counts`` in place."""
    for n_documents, term_bytes, weight_bytes in zip(
        blocks["n_documents"], blocks["terms"], blocks["weights"]
    ):
        terms = np.frombuffer(term_bytes.as_py(), np.int32).astype(np.intp)
        weights = np.frombuffer(weight_bytes.as_py()).reshape(-1, n_documents.as_py())
        affinity = affinities.take(terms.reshape(weights.shape), axis=1)
        topic_factors, scales = _responsibility_factors(
            affinity, weights, _infer_block_mixtures(affinity, weights)
        )
        # Allocate a new array: np.add.at is many times slower when the dtype comes from an unpickled array.
        expected_counts = np.empty(weights.shape)
        for topic_counts, topic_affinity, topic_factor in zip(
            counts, affinity, topic_factors
        ):
            np.multiply(topic_affinity, topic_factor, out=expected_counts)
            expected_counts *= scales
            np.add.at(topic_counts, terms, expected_counts.ravel())


def _responsibility_factors(
    affinity: np.ndarray, weights: np.ndarray, mixtures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the factors of :func:`_expected_topic_counts` for a block. Axes: topic (t), position (p), doc (d)."""
    topic_factors = _exp_digamma(mixtures)
    normalizers = np.einsum("tpd,td->pd", affinity, topic_factors)
    normalizers += 1e-100
    return topic_factors, np.divide(weights, normalizers, out=normalizers)


def _infer_block_mixtures(affinity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute :func:`_infer_mixtures` for a block using matrix products.

    A mixture's low-order bits can depend on its position in the block, so use this only for sums over documents.
    """
    k, padded_length, n_documents = affinity.shape
    result = np.ones((k, n_documents))
    is_active = np.ones(n_documents, bool)
    for _ in range(_MOST_SWEEPS):
        for rows in _split_into_chunks(
            np.flatnonzero(is_active), _CELLS_AT_A_TIME // (k * padded_length)
        ):
            chunk_affinity, chunk_weights, mixtures = (
                arr.take(rows, axis=-1) for arr in (affinity, weights, result)
            )
            for _ in range(_MIXTURE_STEPS):
                before = mixtures
                topic_factors, scales = _responsibility_factors(
                    chunk_affinity, chunk_weights, before
                )
                mixtures = 1 / k + topic_factors * np.einsum(
                    "tpd,pd->td", chunk_affinity, scales
                )
            result[:, rows], is_active[rows] = mixtures, _is_unconverged(
                before, mixtures
            )
        if not is_active.any():
            break
    return result


def _is_unconverged(before: np.ndarray, mixtures: np.ndarray) -> np.ndarray:
    return np.abs(mixtures - before).sum(axis=0) > 2 * _TOLERANCE * mixtures.sum(axis=0)


def document_mixtures(
    indices: pa.Array, values: pa.Array, affinities: np.ndarray
) -> pa.Array:
    """Return the topic distribution of each sparse document vector, or null for an empty vector."""
    distributions = np.zeros((len(indices), len(affinities)))
    for rows, terms, weights, lengths in _iter_document_batches(
        indices, values, len(affinities)
    ):
        mixtures = _infer_mixtures(affinities.take(terms, axis=1), weights, lengths)
        distributions[rows] = (mixtures / mixtures.sum(axis=0)).T
    offsets = np.arange(len(distributions) + 1, dtype=np.int32) * len(affinities)
    return pa.ListArray.from_arrays(
        offsets, distributions.ravel(), mask=pa.array(~distributions.any(axis=1))
    )


def _iter_document_batches(
    indices: pa.Array, values: pa.Array, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(rows, terms, weights, lengths)`` for non-empty documents, in batches that fit in the CPU cache."""
    lengths = pc.list_value_length(indices).fill_null(0).to_numpy()
    terms = indices.flatten().to_numpy()
    weights = values.flatten().to_numpy()
    non_empty_rows = np.flatnonzero(lengths)
    ends = np.cumsum(lengths, dtype=np.int64)
    for rows in np.split(
        non_empty_rows,
        np.flatnonzero(np.diff(ends[non_empty_rows] * k // _CELLS_AT_A_TIME)) + 1,
    ):
        if len(rows):
            entries = slice(ends[rows[0]] - lengths[rows[0]], ends[rows[-1]])
            yield rows, terms[entries], weights[entries], lengths[rows]


def _expected_topic_counts(
    affinity: np.ndarray, weights: np.ndarray, lengths: np.ndarray, mixtures: np.ndarray
) -> np.ndarray:
    """Compute the expected count for each topic (row) and entry (column), given the document's mixture."""
    expected_counts = np.repeat(_exp_digamma(mixtures), lengths, axis=1)
    expected_counts *= affinity
    expected_counts *= weights / (expected_counts.sum(axis=0) + 1e-100)
    return expected_counts


def _infer_mixtures(
    affinity: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Infer each document's topic weights, including the prior. Converged documents skip further updates."""
    prior = 1 / len(affinity)
    active_docs = np.arange(len(lengths))
    result = mixtures = np.ones((len(affinity), len(lengths)))
    for _ in range(_MOST_SWEEPS):
        starts = np.cumsum(lengths) - lengths
        for _ in range(_MIXTURE_STEPS):
            before = mixtures
            mixtures = prior + np.add.reduceat(
                _expected_topic_counts(affinity, weights, lengths, before),
                starts,
                axis=1,
            )
        result[:, active_docs] = mixtures
        is_active = _is_unconverged(before, mixtures)
        if not is_active.any():
            break
        entries = np.flatnonzero(np.repeat(is_active, lengths))
        active_docs = active_docs[is_active]
        lengths = lengths[is_active]
        mixtures = mixtures.compress(is_active, axis=1)
        affinity = affinity.take(entries, axis=1)
        weights = weights[entries]
    return result
