"""Test stub for a pretrained sentence encoder: an ONNX model with a per-word embedding lookup."""

from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pytest

# ONNX tensor element types (TensorProto.DataType).
FLOAT, INT64 = 1, 7


def write_tiny_encoder(
    model_dir: Path, word_vectors: Mapping[str, Sequence[float]]
) -> None:
    """Write ``model.onnx`` and ``tokenizer.json``. The first word pads and stands for unknowns."""
    tokenizers = pytest.importorskip("tokenizers")
    vocab = {word: token_id for token_id, word in enumerate(word_vectors)}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(vocab, next(iter(vocab)))
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embeddings = np.array(list(word_vectors.values()), dtype="<f4")
    dim_fields = [(1, size) for size in embeddings.shape]
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            _encode_message(
                *dim_fields, (2, FLOAT), (8, b"table"), (9, embeddings.tobytes())
            ),
        ),
        (11, _encode_value_info(b"input_ids", INT64)),
        (12, _encode_value_info(b"tokens", FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
    )


def _encode_value_info(name: bytes, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    return b"".join(
        (
            _encode_varint(field_number << 3) + _encode_varint(value)
            if isinstance(value, int)
            else _encode_varint(field_number << 3 | 2)
            + _encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
