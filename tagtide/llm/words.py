"""Vectorised tokenisation and hashing of Arrow text batches, without creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagtide.llm.ragged import chunk_slices, segment_ids, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = b" " + bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays use tens of bytes per word, so tasks process text in chunks of this size to bound memory.
PIECE_BYTES = 2 * 1024 * 1024

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 2**64)
_LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix(first * np.uint64(_ODD) + np.asarray(second).astype(np.uint64))


def _text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, PIECE_BYTES
    )


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``PIECE_BYTES`` in the ``text`` column. Individual texts are never split."""
    for batch in batches:
        for row_slice in _text_chunk_slices(batch["text"]):
            yield batch[row_slice]


def apply_in_chunks(
    func: Callable[..., pa.Array], texts: pa.Array, *arrays: pa.Array
) -> pa.Array:
    """Evaluate ``func(texts, *arrays)`` on about ``PIECE_BYTES`` of text at a time and concatenate the results."""
    return pa.concat_arrays(
        [
            func(texts[row_slice], *(array[row_slice] for array in arrays))
            for row_slice in _text_chunk_slices(texts)
        ]
    )


class Words:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    ``data`` holds each word followed by the first separator, ``starts`` the words' byte offsets into it,
    and ``bounds`` the text boundaries as word offsets. ``lower`` only lowercases ASCII letters.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        delimiter = separators[:1]
        translation = bytes.maketrans(separators, delimiter * len(separators))
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        raw = delimiter.join([*encoded.to_numpy(zero_copy_only=False), b""])
        normalized = np.frombuffer(
            raw.translate(translation.lower() if lower else translation), np.uint8
        )
        keep_mask = normalized != ord(delimiter)
        word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        packed = normalized[keep_mask]
        text_ends = np.cumsum(pc.binary_length(encoded).to_numpy() + 1)

        self.data = packed.tobytes()
        self.starts = np.concatenate(
            [[0], np.flatnonzero(packed == ord(delimiter)) + 1]
        )
        self.bounds = np.concatenate([[0], np.searchsorted(word_ends, text_ends)])
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return np.diff(self.starts) - 1

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(0, self.counts)

    @cached_property
    def left(self) -> np.ndarray:
        """The number of words remaining in the text at each word, including that word."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_bytes(self.starts[:-1], self.lengths)

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range of ``data``, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = combine_hashes(
            lengths.astype(np.uint64),
            uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)],
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending = np.flatnonzero(lengths > offset)
            chunks = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[starts[index] : starts[index] + lengths[index]]
            )
        return hashes

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and size of every word n-gram; a text under ``n`` words yields one shorter n-gram."""
        start_indices = np.flatnonzero((self.left >= n) | (self.position == 0))
        return start_indices, np.minimum(self.left[start_indices], n)

    def hash_runs(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Compute a 64-bit polynomial rolling hash of each n-gram, using prefix sums over the word hashes."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_ODD, _ODD_INVERSE)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return mix(
            (prefix_sums[start_indices + sizes] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def join_runs(self, start_indices: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        """Return the bytes of each n-gram as stored in ``data``. Each n-gram must have at least one word."""
        spans = zip(
            self.starts[start_indices].tolist(),
            (self.starts[start_indices + sizes] - 1).tolist(),
        )
        return pa.array([self.data[start:stop] for start, stop in spans], pa.binary())

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, each with its trailing separator."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owner, values, minlength=len(self.counts))
