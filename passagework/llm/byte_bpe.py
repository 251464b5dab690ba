"""A byte-level BPE tokenizer for Spark: pre-tokenization, word encoding and vocabulary lookup."""

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from passagework.llm.arrays import list_lengths, lengths_to_offsets
from passagework.session import ship_package

DEFAULT_FILE = "byte_bpe_50k.json"

_WORDS_PER_CALL = 4096
# Words are split before these characters. Otherwise, "end." and "end," would be distinct words.
_PUNCTUATION = '.,;:!?#$%&*()"-/'


@dataclass(frozen=True)
class ByteBpe:
    """A broadcast ``tokenizers`` definition. ``version`` is the file name and a content hash."""

    version: str
    size: int
    marks: str
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "ByteBpe":
        """Load a local tokenizer file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = file.read_bytes()
        config = json.loads(content)
        _check_words_are_independent(config)
        added_tokens = config["added_tokens"]
        vocab_size = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(token["id"] for token in added_tokens),
            ]
        )
        punctuation = "".join(
            char
            for char in _PUNCTUATION
            if all(char not in t["content"] for t in added_tokens)
        )
        version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        ship_package(spark)
        return cls(
            version,
            vocab_size,
            punctuation,
            spark.sparkContext.broadcast(content.decode()),
        )

    def words(self, text: Column) -> Column:
        """Split ``text`` into words, each with its leading whitespace. Null yields no words.

        The split points are a subset of the tokenizer's own, limited to those independent of
        context and Unicode version. Concatenating the words' token ids therefore gives the text's.
        """
        marks = "".join(f"\\{char}" for char in self.marks)
        pattern = rf"(?U)\s*+(?:\p{{L}}++(?:(?=[\s{marks}])|\S*+)|\S++)|\s++"
        return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Runs inside a task."""
        tokenizer = _load_tokenizer(self.definition.value)
        id_chunks = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], id_chunks[0].type)
            )
        return pa.concat_arrays(id_chunks)

    def count(self, text: Column) -> Column:
        """Count tokens without a shuffle: each batch encodes its own distinct words."""

        def count_batch(word_lists: pa.Array) -> pa.Array:
            words = word_lists.flatten().dictionary_encode()
            token_counts = list_lengths(self.encode_words(words.dictionary))[
                np.asarray(words.indices)
            ]
            return pa.array(
                np.diff(
                    lengths_to_offsets(token_counts)[
                        lengths_to_offsets(list_lengths(word_lists))
                    ]
                )
            )

        return F.arrow_udf(count_batch, "long")(self.words(text))

    def pieces(self) -> pa.Table:
        """Return the vocabulary table, which maps each token ``id`` to its ``piece`` bytes."""
        return _build_vocab_table(self.definition.value)


def _check_words_are_independent(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only a byte-level BPE that encodes each word on its own is supported"
        )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism, as Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _build_vocab_table(definition: str) -> pa.Table:
    # The vocabulary stores visible Latin-1 bytes as is and remaps the rest starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 256))
    config = json.loads(definition)
    vocab = config["model"]["vocab"].items()
    pieces = {
        token_id: piece.translate(to_latin1).encode("latin-1")
        for piece, token_id in vocab
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.table(
        {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
    )
