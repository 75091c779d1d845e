"""Convert conversations to token ids and loss masks by applying a chat template at the token level.

Roles and texts are tokenized separately and the template's special token ids are inserted between
them. As a result, no token spans a segment boundary, the mask depends only on segment lengths, and
message content cannot inject special tokens.
"""

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tagtide.llm.encoders import ByteLevelEncoder, TextEncoder
from tagtide.llm.offsets import with_offset
from tagtide.llm.ragged import (
    coverage_mask,
    chunk_slices,
    sizes_to_offsets,
    concat_ranges,
)
from tagtide.llm.sharing import load_tokenizer, broadcast_with_code
from tagtide.operators.joins import lookup_join
from tagtide.staging import materialize_with_size

_CHARS_PER_BATCH = 250_000
_ENCODED_SCHEMA = "input_ids array<int>, loss_mask array<boolean>, formatted string"
_DECODED_SCHEMA = "turns array<struct<role string, text string>>, loss_text string"


@dataclass(frozen=True)
class SpecialTokens:
    """Special tokens for the chat template ``begin (role_start role role_end text turn_end)*``.

    They are assigned the first four ids after the tokenizer's vocabulary, in field order.
    """

    begin: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in astuple(self)):
            raise ValueError("a marker needs two characters or more, and no backslash")

    def turn(self, role: str, text: str, is_first: bool) -> str:
        """Render one turn with the template. ``role`` and ``text`` must already be escaped."""
        return f"{self.begin if is_first else ''}{self.role_start}{role}{self.role_end}{text}{self.turn_end}"

    def escape(self, texts: list[str]) -> list[str]:
        """Double each backslash and insert a backslash after the first character of each special token."""
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in astuple(self)
        )
        pattern = re.compile("|".join([r"\\", *token_patterns]))
        return [pattern.sub(r"\g<0>\\", text) for text in texts]


def unescape(text: str) -> str:
    """Undo :meth:`SpecialTokens.escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class ChatFormat:
    """A chat template paired with a tokenizer, which must round-trip text (e.g. a byte-level tokenizer).

    The loss mask covers the texts of ``loss_roles`` and, with ``learn_turn_end``, their end-of-turn tokens.
    """

    def __init__(
        self,
        tokenizer_file: str,
        special_tokens: SpecialTokens = SpecialTokens(),
        loss_roles: tuple[str, ...] = ("assistant",),
        learn_turn_end: bool = False,
    ):
        self._assembler = _ChatCodec(
            load_tokenizer(tokenizer_file), special_tokens, loss_roles, learn_turn_end
        )

    def format(self, turns: DataFrame, part_chars: int = 250_000) -> DataFrame:
        """Encode ``conv_id, turn, role, text`` rows as ``conv_id, part, is_split, input_ids, loss_mask, formatted``.

        Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept.
        Null roles and texts become empty strings, and rows with a null ``conv_id`` form one conversation.

        Each conversation produces one row (part 0) unless it exceeds ``part_chars``. Longer ones are
        flagged ``is_split`` and split at turn boundaries into parts that are encoded in parallel.
        Concatenating the parts in order gives the full conversation.
        """
        role, text = (coalesce(name, lit("")) for name in ("role", "text"))
        rows = turns.select(
            struct("conv_id").alias("conversation"),
            struct(
                isnull("turn"), "turn", role.alias("role"), text.alias("text")
            ).alias("turn"),
            (length(role) + length(text) + 1).alias("size"),
        )
        sizes = rows.groupBy("conversation").agg(F.sum("size").alias("size"))
        oversized = materialize_with_size(
            sizes.filter(col("size") > part_chars).select("conversation")
        )
        codec_bc = broadcast_with_code(turns.sparkSession, self._assembler)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    codec_bc.value.encode(batch[chunk])
                    for chunk in chunk_slices(
                        batch["size"].to_numpy(), _CHARS_PER_BATCH
                    )
                )

        def encode_conversations(df: DataFrame, is_split: bool) -> DataFrame:
            part = (
                floor(col("offset") / part_chars) if is_split else lit(0).cast("bigint")
            )
            parts = df.withColumn("part", part).groupBy("conversation.conv_id", "part")
            grouped = parts.agg(
                sort_array(collect_list("turn")).alias("turns"),
                F.sum("size").alias("size"),
            )
            schema = f"conv_id {grouped.schema['conv_id'].dataType.simpleString()}, part bigint, {_ENCODED_SCHEMA}"
            return grouped.mapInArrow(encode_batches, schema).withColumn(
                "is_split", lit(is_split)
            )

        if not oversized.n_rows:
            return encode_conversations(rows, False)
        short_df, long_df = (
            lookup_join(rows, oversized, ["conversation"], how)
            for how in ("left_anti", "left_semi")
        )
        return encode_conversations(short_df, False).union(
            encode_conversations(
                with_offset(long_df, "size", ["turn"], "conversation"), True
            )
        )

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Decode the token ids and add the unescaped ``turns`` and ``loss_text`` (the text selected by the loss mask)."""
        codec_bc = broadcast_with_code(formatted.sparkSession, self._assembler)

        @arrow_udf(_DECODED_SCHEMA)
        def decode(ids: pa.Array, masks: pa.Array) -> pa.Array:
            rows = (
                codec_bc.value.decode(*(field.values.to_numpy(False) for field in row))
                for row in zip(ids, masks)
            )
            return pa.array(rows)

        decoded = decode("input_ids", "loss_mask")
        return formatted.withColumns(
            {name: decoded[name] for name in ("turns", "loss_text")}
        )


class _ChatCodec:
    def __init__(
        self,
        tokenizer: Tokenizer,
        special_tokens: SpecialTokens,
        loss_roles: tuple[str, ...],
        learn_turn_end: bool,
    ):
        self._tokenizer = tokenizer
        self._markers = special_tokens
        self._loss_roles = loss_roles
        self._learn_turn_end = learn_turn_end
        self._first_reserved = max(tokenizer.get_vocab().values()) + 1
        encoder_cls = (
            ByteLevelEncoder if ByteLevelEncoder.suits(tokenizer) else TextEncoder
        )
        self._encoder = encoder_cls(tokenizer, self._first_reserved + 3)

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        turns = batch["turns"].flatten()
        turn_offsets = sizes_to_offsets(batch["turns"].value_lengths().to_numpy())
        is_first_turn = np.zeros(len(turns), bool)
        is_first_turn[turn_offsets[:-1]] = batch["part"].to_numpy() == 0
        raw_roles = turns.field("role").to_pylist()
        roles = self._markers.escape(raw_roles)
        texts = self._markers.escape(turns.field("text").to_pylist())

        # Encode the tokenizer's own special tokens as plain text too.
        self._tokenizer.encode_special_tokens = True
        role_ids, role_sizes = self._encoder.encode_bare(
            pa.array(roles, pa.large_string())
        )
        text_ids, text_sizes = self._encoder.encode_bare(
            pa.array(texts, pa.large_string())
        )
        begin, role_start, role_end, turn_end = self._first_reserved + np.arange(4)
        segments = begin, role_start, role_ids, role_end, text_ids, turn_end
        sizes = np.column_stack(
            np.broadcast_arrays(is_first_turn, 1, role_sizes, 1, text_sizes, 1)
        )
        ends = np.cumsum(sizes).reshape(sizes.shape)
        ids = np.empty(sizes.sum(), np.int32)
        for segment, size, end in zip(segments, sizes.T, ends.T):
            ids[concat_ranges(end - size, size)] = segment
        *_, text_start, text_stop, turn_stop = ends[
            [role in self._loss_roles for role in raw_roles]
        ].T
        mask = coverage_mask(
            text_start, turn_stop if self._learn_turn_end else text_stop, len(ids)
        )

        offsets = np.concatenate([[0], ends[:, -1]])[turn_offsets]
        rendered_turns = list(
            map(self._markers.turn, roles, texts, is_first_turn.tolist())
        )
        formatted = [
            "".join(rendered_turns[start:stop])
            for start, stop in pairwise(turn_offsets)
        ]
        columns = [pa.ListArray.from_arrays(offsets, values) for values in (ids, mask)]
        names = ["conv_id", "part", "input_ids", "loss_mask", "formatted"]
        return pa.record_batch(
            [batch["conv_id"], batch["part"], *columns, pa.array(formatted)], names
        )

    def decode(self, ids: np.ndarray, mask: np.ndarray) -> dict:
        def decode_span(span: np.ndarray) -> str:
            return unescape(
                self._tokenizer.decode(span.tolist(), skip_special_tokens=False)
            )

        role_starts, role_ends, turn_ends = (
            np.flatnonzero(ids == self._first_reserved + n) for n in (1, 2, 3)
        )
        turns = [
            {
                "role": decode_span(ids[role_start + 1 : role_end]),
                "text": decode_span(ids[role_end + 1 : turn_end]),
            }
            for role_start, role_end, turn_end in zip(role_starts, role_ends, turn_ends)
        ]
        boundaries = np.flatnonzero(
            np.diff(mask & (ids < self._first_reserved), prepend=False, append=False)
        )
        return {
            "turns": turns,
            "loss_text": "".join(
                decode_span(ids[start:stop])
                for start, stop in boundaries.reshape(-1, 2)
            ),
        }
