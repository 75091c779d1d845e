"""A toy sentiment model in the standard ONNX export layout: three logits per token, summed over the sequence."""

import json

import numpy as np
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from tagtide.sources.folders import Folder

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, since the ``onnx`` package is not installed."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _make_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return _encode_message(*((1, name) for name in inputs), (2, output), (4, op_type))


def _make_tensor(name: str, values: np.ndarray) -> bytes:
    elem_type = _INT64 if values.dtype == np.int64 else _FLOAT
    return _encode_message(
        *((1, size) for size in values.shape),
        (2, elem_type),
        (8, name),
        (9, values.tobytes())
    )


def _make_value_info(name: str, elem_type: int, *axes: str) -> bytes:
    shape = _encode_message(*((1, _encode_message((2, axis))) for axis in axes))
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def _make_embedding_sum_model(embedding: np.ndarray) -> bytes:
    graph = _encode_message(
        (1, _make_node("Mul", ["input_ids", "attention_mask"], "ids")),
        (1, _make_node("Gather", ["embedding", "ids"], "vectors")),
        (1, _make_node("ReduceSum", ["vectors", "token_axis"], "sums")),
        (1, _make_node("Squeeze", ["sums", "token_axis"], "logits")),
        (2, "summed_embedding"),
        (5, _make_tensor("embedding", embedding.astype(np.float32))),
        (5, _make_tensor("token_axis", np.array([1], np.int64))),
        (11, _make_value_info("input_ids", _INT64, "batch", "tokens")),
        (11, _make_value_info("attention_mask", _INT64, "batch", "tokens")),
        (12, _make_value_info("logits", _FLOAT, "batch", "labels")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def write_model(polarities: dict[str, int], folder: Folder) -> None:
    """Write the ONNX model, tokenizer and label config to ``folder``."""
    logits = {"[UNK]": (0, 0, 0), "[CLS]": (0, 0.5, 0)} | {
        term: (-p, 0, p) for term, p in polarities.items()
    }
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: index for index, token in enumerate(logits)}, unk_token="[UNK]"
        )
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    folder.write_file(
        "model.onnx", _make_embedding_sum_model(np.array(list(logits.values())))
    )
    folder.write_file("tokenizer.json", tokenizer.to_str().encode())
    folder.write_file(
        "config.json",
        json.dumps({"id2label": {0: "negative", 1: "neutral", 2: "positive"}}).encode(),
    )
