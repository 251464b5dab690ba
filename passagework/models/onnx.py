"""Sentence embeddings from a pretrained ONNX model, with no deep-learning framework required."""

import functools
from dataclasses import dataclass
from pathlib import Path

import numpy as np

from passagework.models.optional import import_optional_dependency
from passagework.schemas import SNAPSHOT_EMBEDDING_DIM

# Maps each supported transformer input to the matching attribute of a tokenizer encoding.
_INPUT_TO_ENCODING_ATTR = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class OnnxEmbedder:
    """Embeds text by mean-pooling token hidden states and L2-normalising the result.

    ``folder`` contains ``model.onnx`` and ``tokenizer.json``, and must be readable on every node.
    Texts longer than ``window`` tokens are processed in multiple windows rather than truncated.
    """

    folder: str
    width: int = SNAPSHOT_EMBEDDING_DIM
    window: int = 256

    def __post_init__(self):
        _load_model(self.folder, self.window)

    @property
    def name(self) -> str:
        return f"onnx:{self.folder}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        tokenizer, session = _load_model(self.folder, self.window)
        input_attrs = [
            (model_input.name, _INPUT_TO_ENCODING_ATTR[model_input.name])
            for model_input in session.get_inputs()
        ]
        sums = np.zeros((len(texts), self.width))
        for text_sum, encoding in zip(sums, map(tokenizer.encode, texts)):
            for window in [encoding, *encoding.overflowing]:
                inputs = {
                    name: np.array([getattr(window, attr)])
                    for name, attr in input_attrs
                }
                text_sum += session.run(None, inputs)[0].sum(axis=(0, 1))
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return np.divide(sums, norms, out=sums, where=norms > 0)


@functools.cache
def _load_model(folder: str, window: int):
    tokenizers = import_optional_dependency("tokenizers", "tokenizers")
    ort = import_optional_dependency("onnxruntime", "onnxruntime")
    tokenizer = tokenizers.Tokenizer.from_str(
        Path(folder, "tokenizer.json").read_text("utf-8")
    )
    tokenizer.no_padding()
    tokenizer.enable_truncation(window)
    # Use a single thread, since Spark already runs one task per core.
    options = ort.SessionOptions()
    options.intra_op_num_threads = 1
    return tokenizer, ort.InferenceSession(Path(folder, "model.onnx"), options)
