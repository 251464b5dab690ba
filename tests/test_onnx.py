"""Tests for the ONNX adapter, using a stub model that maps each token to a fixed hidden state."""

import numpy as np
import pytest

from passagework.models.embedders import create_embedder
from passagework.operators.embedding import embed
from tests.support import make_df, repeat_word

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

STATES = {"?": [0, 0], "loan": [1, 0], "bond": [0, 1]}
FLOAT, INT64 = 1, 7


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode a protobuf message. Supports only small integers and short byte strings."""
    return b"".join(
        bytes(
            [tag << 3, value]
            if isinstance(value, int)
            else [tag << 3 | 2, len(value), *value]
        )
        for tag, value in fields
    )


def build_lookup_model() -> bytes:
    def encode_value_info(name: bytes, elem_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    weights = np.array(list(STATES.values()), "<f4")
    initializer = encode_protobuf(
        (1, 3), (1, 2), (2, FLOAT), (8, b"t"), (9, weights.tobytes())
    )
    gather_node = encode_protobuf(
        (1, b"t"), (1, b"input_ids"), (2, b"out"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", INT64)), (
        12,
        encode_value_info(b"out", FLOAT),
    )
    graph = encode_protobuf((1, gather_node), (2, b"g"), (5, initializer), *io_fields)
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_embeds_long_text_without_truncation(spark, tmp_path):
    vocabulary = {token: token_id for token_id, token in enumerate(STATES)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_lookup_model())

    texts = [
        "loan",
        "unknown",
        f"{repeat_word(300, 'loan')} {repeat_word(400, 'bond')}",
    ]
    model = create_embedder(f"onnx:{tmp_path}", 2)
    rows = embed(make_df(spark, zip(texts), "text string"), "text", model).collect()
    assert np.allclose([row.embedding for row in rows], [[1, 0], [0, 0], [0.6, 0.8]])


def test_missing_model_files_raise_before_any_job_starts(tmp_path):
    with pytest.raises(FileNotFoundError):
        create_embedder(f"onnx:{tmp_path}", 2)
