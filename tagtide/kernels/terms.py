"""Term-counting kernels that run on executors, vectorized over all documents in an Arrow batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _parent_row_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _to_list_array(
    elements: pa.Array | np.ndarray,
    rows: np.ndarray,
    n_rows: int,
    mask: pa.Array | None = None,
) -> pa.Array:
    """Group ``elements`` into one list per row. Their row indices, ``rows``, must be sorted."""
    offsets = pa.array(np.searchsorted(rows, np.arange(n_rows + 1)), pa.int32())
    return pa.ListArray.from_arrays(offsets, elements, mask=mask)


def _count_row_code_pairs(
    rows: np.ndarray, codes: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (row, non-null code) pair. Return rows, codes and counts, sorted by row and code."""
    code_values = codes.fill_null(-1).to_numpy()
    pairs, counts = np.unique(
        (rows << 32 | code_values)[code_values >= 0], return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def words_and_ngrams(
    words: pa.Array, lemmas: pa.Array, separator: str, max_n: int = 3
) -> pa.Array:
    """Return each document's words, followed by its 1- to ``max_n``-grams of lemmas by length and then position."""
    unigrams = lemmas.flatten()
    rows = _parent_row_indices(lemmas)
    term_chunks = [words.flatten(), unigrams]
    row_chunks = [_parent_row_indices(words), rows]
    ngrams = unigrams
    for offset in range(1, min(max_n, len(unigrams))):
        ngrams = pc.binary_join_element_wise(
            ngrams[:-1], unigrams[offset:], pa.scalar(separator, unigrams.type)
        )
        same_document = rows[offset:] == rows[:-offset]
        term_chunks.append(ngrams.filter(same_document))
        row_chunks.append(rows[offset:][same_document])
    term_rows = np.concatenate(row_chunks)
    order = np.argsort(term_rows, kind="stable")
    return _to_list_array(
        pa.concat_arrays(term_chunks).take(order),
        term_rows[order],
        len(lemmas),
        lemmas.is_null(),
    )


def batch_statistics(documents: pa.Array) -> pa.Array:
    """Compute the batch's ``term, tf, df``, spread evenly across its rows. Each document also adds one null term."""
    encoded = documents.flatten().dictionary_encode()
    n_documents = len(documents) - documents.null_count
    _, codes, counts = _count_row_code_pairs(
        _parent_row_indices(documents), encoded.indices
    )
    terms = pa.concat_arrays([encoded.dictionary, pa.nulls(1, encoded.dictionary.type)])
    tf = np.append(
        np.bincount(codes, counts).astype(np.int64), n_documents + encoded.null_count
    )
    df = np.append(np.bincount(codes), n_documents)
    statistics = pa.StructArray.from_arrays([terms, tf, df], ["term", "tf", "df"])
    return _to_list_array(
        statistics, np.arange(len(terms)) * len(documents) // len(terms), len(documents)
    )


def count_vectors(documents: pa.Array, vocabulary: pa.Array | None) -> pa.Array:
    """Return sorted ``indices`` and their ``counts`` per document. Without a vocabulary, inputs must be indices."""
    elements = documents.flatten()
    codes = (
        elements if vocabulary is None else pc.index_in(elements, value_set=vocabulary)
    )
    rows, *columns = _count_row_code_pairs(_parent_row_indices(documents), codes)
    lists = [_to_list_array(column, rows, len(documents)) for column in columns]
    return pa.StructArray.from_arrays(lists, ["indices", "counts"])


def indices_to_terms(indices: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Map each list of indices to vocabulary terms; out-of-range indices map to null."""
    positions = indices.flatten().fill_null(-1).to_numpy()
    terms = vocabulary.take(
        pa.array(positions, mask=(positions < 0) | (positions >= len(vocabulary)))
    )
    return _to_list_array(
        terms, _parent_row_indices(indices), len(indices), indices.is_null()
    )


def weighted_vectors(vectors: pa.Array, term_weights: np.ndarray) -> pa.Array:
    """Multiply the counts from :func:`count_vectors` by their term weights, returning ``indices`` and ``values``."""
    indices, counts = vectors.flatten()
    values = counts.flatten().to_numpy() * term_weights[indices.flatten().to_numpy()]
    lists = [
        indices,
        _to_list_array(values, _parent_row_indices(indices), len(vectors)),
    ]
    return pa.StructArray.from_arrays(lists, ["indices", "values"])


def top_k_indices(vectors: pa.Array, k: int) -> pa.Array:
    """Return the top ``k`` indices from :func:`weighted_vectors`, stably ranked by value rounded to six decimals."""
    indices, values = vectors.flatten()
    rows = _parent_row_indices(indices)
    order = np.lexsort((-np.floor(values.flatten().to_numpy() * 1e6 + 0.5), rows))
    starts = np.searchsorted(rows, np.arange(len(vectors)))
    is_top_k = np.arange(len(rows)) - starts[rows] < k
    return _to_list_array(
        indices.flatten().take(order[is_top_k]), rows[is_top_k], len(vectors)
    )
