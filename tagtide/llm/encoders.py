"""Encode Arrow batches of text as flat arrays of token ids on the executors."""

import string
from array import array
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tagtide.llm.sharing import encode_all
from tagtide.llm.words import Words

# Latin-1 letters, which Unicode normalisation never merges with each other, and the delimiters that can end a run of them.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_RUN_ENDS = string.punctuation + string.whitespace
# Possible leading bytes of a whitespace or control character in UTF-8.
_MAY_BEGIN_SPACE = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_MOST_REMEMBERED = 500_000
_LONGEST_REMEMBERED = 48
_STRINGS_AT_A_TIME = 4096


class TextEncoder:
    """Encodes whole texts using the smallest unsigned dtype that fits the vocabulary."""

    def __init__(self, tokenizer: Tokenizer, eos_id: int):
        self._tokenizer, self._end_id = tokenizer, eos_id
        self._type = np.dtype(
            np.uint16
            if max(eos_id, *tokenizer.get_vocab().values()) < 2**16
            else np.uint32
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids with an EOS id after each text, and a mask of the EOS positions."""
        ids, sizes = self.encode_bare(texts)
        ends = np.cumsum(sizes)
        return np.insert(ids, ends, self._end_id), np.insert(
            np.zeros(len(ids), bool), ends, True
        )

    def encode_bare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids without separators, and the token count of each text."""
        packed, text_offsets = self._packed_parts(texts)
        _, offsets, data = packed.buffers()
        token_offsets = (
            np.frombuffer(offsets, np.int64, len(packed) + 1)[text_offsets]
            // self._type.itemsize
        )
        return np.frombuffer(data or b"", self._type, token_offsets[-1]), np.diff(
            token_offsets
        )

    def _packed_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text segment's token ids packed as bytes, and each text's offset into the segments."""
        return pa.array(
            self._pack(texts.fill_null("").to_pylist()), pa.large_binary()
        ), np.arange(len(texts) + 1)

    def _pack(self, texts: list[str]) -> list[bytes]:
        return [
            array(self._type.char, ids).tobytes()
            for ids in encode_all(self._tokenizer, texts)
        ]


class ByteLevelEncoder(TextEncoder):
    """A faster equivalent of :class:`TextEncoder` for compatible byte-level tokenizers (see :meth:`suits`).

    These tokenizers start a new token at every space that precedes a visible character. Texts are
    split at those spaces, and each worker caches the token ids of the segments.
    """

    def __init__(self, tokenizer: Tokenizer, eos_id: int):
        super().__init__(tokenizer, eos_id)
        self._known: dict[str, bytes] = {}

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Check that unmodified text is split by the standard byte-level regex and no added token contains or strips spaces."""
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        is_standard = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        is_space_sensitive = any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
        return is_standard and tokenizer.normalizer is None and not is_space_sensitive

    def _packed_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        text_bytes = np.frombuffer(data or b"", np.uint8, offsets[-1])
        spaces = np.flatnonzero(text_bytes[:-1] == ord(" "))
        is_split_point = ~np.isin(text_bytes[spaces + 1], _MAY_BEGIN_SPACE) & ~np.isin(
            spaces + 1, offsets
        )
        segment_offsets = np.sort(np.concatenate([offsets, spaces[is_split_point]]))
        segments = pa.Array.from_buffers(
            texts.type,
            len(segment_offsets) - 1,
            [None, pa.py_buffer(segment_offsets), data],
        )
        return _pack_with_cache(segments, self._known, self._pack), np.searchsorted(
            segment_offsets, offsets
        )


class WordEncoder(TextEncoder):
    """A much faster equivalent of :class:`TextEncoder` for tokenizers that encode each word independently.

    The tokenizer must drop whitespace, ignore case, and split letters from punctuation; it is rejected
    if it fails a check on sample texts. A word's leading letters go directly to the tokenizer's model,
    bypassing the much slower normalizer and pre-tokenizer, while the suffix goes through the full
    pipeline. Each worker caches the token ids of both.
    """

    def __init__(self, tokenizer: Tokenizer, eos_id: int):
        super().__init__(tokenizer, eos_id)
        self._known_runs: dict[str, bytes] = {}
        self._known_rests: dict[str, bytes] = {}
        self._model_spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }
        samples = pa.array(
            [
                f"{letter}aB{letter}{delimiter}s{delimiter}12{delimiter} "
                for letter in _LETTERS
                for delimiter in _RUN_ENDS
            ]
        )
        if not np.array_equal(
            self.encode(samples)[0], TextEncoder(tokenizer, eos_id).encode(samples)[0]
        ):
            raise ValueError("this tokenizer's ids cannot be put together word by word")

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _packed_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = Words(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        prefixes, suffixes = _split_leading_letters(
            dict_encoded.dictionary.cast(pa.large_string())
        )
        packed_prefixes = _pack_with_cache(
            pc.utf8_lower(prefixes), self._known_runs, self._pack_runs
        )
        packed_suffixes = _pack_with_cache(suffixes, self._known_rests, self._pack)
        packed_words = pc.binary_join_element_wise(
            packed_prefixes, packed_suffixes, pa.scalar(b"", pa.large_binary())
        )
        return packed_words.take(dict_encoded.indices), words.bounds

    def _pack_runs(self, prefixes: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        typecode = self._type.char
        token_lists = (
            tokenize(prefix.translate(self._model_spelling)) if prefix else ()
            for prefix in prefixes
        )
        return [
            array(typecode, [token.id for token in tokens]).tobytes()
            for tokens in token_lists
        ]


def _split_leading_letters(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a ``_LETTERS`` prefix (empty unless followed by one of ``_RUN_ENDS``) and a suffix."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(words) + 1)
    split_points = (
        offsets[1:] - pc.binary_length(pc.utf8_ltrim(words, _LETTERS)).to_numpy()
    )
    is_delimited = np.isin(
        np.frombuffer(data or b"", np.uint8)[split_points], list(_RUN_ENDS.encode())
    )
    segment_offsets = np.repeat(offsets, 2)[:-1]
    segment_offsets[1::2][is_delimited] = split_points[is_delimited]
    segments = pa.Array.from_buffers(
        words.type, 2 * len(words), [None, pa.py_buffer(segment_offsets), data]
    )
    return segments[0::2], segments[1::2]


def _pack_with_cache(
    strings: pa.Array, cache: dict[str, bytes], pack: Callable[[list[str]], list[bytes]]
) -> pa.Array:
    """Return ``pack(strings)``, computing only the distinct strings missing from the size-bounded ``cache``."""
    # Evict the newest entries, since frequent strings tend to be cached first.
    while len(cache) > _MOST_REMEMBERED:
        cache.popitem()
    dict_encoded = strings.dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    packed = list(map(cache.get, distinct))
    for cache_misses in batched(
        [index for index, ids in enumerate(packed) if ids is None], _STRINGS_AT_A_TIME
    ):
        for index, ids in zip(
            cache_misses, pack([distinct[index] for index in cache_misses])
        ):
            packed[index] = ids
            if len(distinct[index]) <= _LONGEST_REMEMBERED:
                cache[distinct[index]] = ids
    return pa.array(packed, pa.large_binary()).take(dict_encoded.indices)
