"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are word n-grams and word shape n-grams, which generalize to words unseen in training.
Shards of the training set are trained in parallel, one example at a time (McMahan et al., 2013),
and their optimizer states are averaged after each epoch. Scoring is one sparse dot product per
text with a fixed-size broadcast weight vector.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame
from passagework.llm.arrays import (
    flatten_lists,
    list_lengths,
    to_list_array,
    mix_hash,
    lengths_to_offsets,
    runs,
    window_hashes,
)
from passagework.llm.corpus import column, save
from passagework.llm.texts import Texts, Words, to_struct_array, make_text_udf

# Target bytes of training examples per task.
SHARD_BYTES = 48 << 20

_SHAPES = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_BIAS_INDEX = 0
# Shard deltas are quantized to integer multiples of this, so their sum is order-independent.
_UNIT = 2.0**-32


class _SparseVectors(NamedTuple):
    """Concatenated sparse vectors. Each includes the bias feature, so none is empty."""

    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash the shape of each word.

    A shape encodes the classes of the word's first, middle and last characters, and whether the
    word repeats the previous one.
    """
    char_classes = np.frombuffer(words.texts.data.translate(_SHAPES), np.uint8)
    shapes = np.zeros(len(words), np.int64)
    shapes[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    for offsets in (words.starts, (words.starts + words.ends - 1) >> 1, words.ends - 1):
        shapes = shapes << 8 | char_classes[offsets]
    return mix_hash(shapes)


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that maps n-grams of up to ``longest`` words to ``2 ** bits`` features.

    A feature's value is ``sqrt(count / word count)``, which normalizes for text length.
    """

    bits: int = 18
    longest: int = 2

    def vectors(self, texts: pa.Array) -> _SparseVectors:
        words = Texts.of(texts).words()
        row_keys = words.rows << self.bits
        hash_arrays = (words.hashes, _shape_hashes(words))
        keys = [np.arange(len(texts)) << self.bits | _BIAS_INDEX]
        for width in range(1, self.longest + 1):
            starts = words.window_starts(width)
            for hashes in hash_arrays:
                features = window_hashes(hashes, width)[starts] >> 64 - self.bits
                keys.append(
                    row_keys[starts]
                    | np.maximum(features.view(np.int64), _BIAS_INDEX + 1)
                )
        keys = np.sort(np.concatenate(keys))
        run_starts, counts = runs(keys)
        row_ids = keys[run_starts] >> self.bits
        features = keys[run_starts] & (1 << self.bits) - 1
        values = np.sqrt(counts / np.maximum(words.counts, 1)[row_ids])
        values[features == _BIAS_INDEX] = 1.0
        return _SparseVectors(features, values, runs(row_ids)[1])


@dataclass(frozen=True)
class QualityModel:
    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full text. Null texts use only the bias."""
        ngrams = self.ngrams
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def predict_batch(texts: pa.Array) -> pa.Array:
            features, values, lengths = ngrams.vectors(texts)
            margins = np.add.reduceat(
                weights.value[features] * values, lengths_to_offsets(lengths)[:-1]
            )
            return pa.array(_sigmoid(margins))

        return make_text_udf(predict_batch, "double")(text)


@dataclass(frozen=True)
class FtrlTrainer:
    """Fits a model to at most ``max_examples`` labelled rows, sampled by a hash of their ids.

    ``alpha`` and ``beta`` set the per-feature learning rate, and ``l1`` and ``l2`` are the
    regularization strengths. In each of the ``epochs``, every shard iterates over its examples
    ``passes`` times.
    """

    ngrams: HashedNgrams = HashedNgrams()
    max_examples: int = 20_000
    epochs: int = 2
    passes: int = 3
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Train on the full texts of ``docs``, joined by id to ``label_column`` of ``labels``.

        Null ids and labels other than 0 and 1 are ignored. Duplicate rows count once, and an id
        with both labels is an example of each class. With no examples, every text scores 0.5. The
        model does not depend on row order or partitioning. Labels with no matching document do not
        count towards ``max_examples``, and other columns are ignored.
        """
        examples = self._examples(
            docs, labels, column(label_column), id_column, text_column
        )
        num_shards = max(1, -(-examples.bytes // SHARD_BYTES))
        sharded_df = examples.rows.withColumn(
            "shard", F.pmod("turn", F.lit(num_shards))
        )
        state = np.zeros((2, 1 << self.ngrams.bits))
        for _ in range(self.epochs):
            state = state + self._epoch(sharded_df, state) / num_shards
        return QualityModel(self.ngrams, self._weights(*state))

    def _examples(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label: Column,
        id_column: str,
        text_column: str,
    ) -> MaterializedFrame:
        def vectorize(texts: pa.Array) -> pa.StructArray:
            features, values, lengths = self.ngrams.vectors(texts)
            return to_struct_array(
                features=to_list_array(features.astype(np.int32), lengths),
                values=to_list_array(values.astype(np.float32), lengths),
            )

        doc_id = column(id_column).alias("id")
        valid_labels = labels.select(doc_id, label.cast("double").alias("label"))
        valid_labels = valid_labels.filter(
            F.col("id").isNotNull() & F.col("label").isin(0, 1)
        ).distinct()
        valid_labels = valid_labels.join(
            docs.select(doc_id).distinct(), "id", "left_semi"
        )
        sample = valid_labels.orderBy(F.xxhash64("id"), "id", "label").limit(
            self.max_examples
        )
        train_df = docs.select(doc_id, column(text_column).alias("text")).join(
            F.broadcast(sample), "id"
        )
        vector = make_text_udf(vectorize, "features array<int>, values array<float>")(
            "text"
        )
        example_hash = F.xxhash64("id", "label", "text").alias("turn")
        train_df = train_df.select(example_hash, "label", vector.alias("vector"))
        examples = save(train_df.select("turn", "label", "vector.*"))
        if examples.count <= self.max_examples:
            return examples
        # Training skips duplicates, but all copies of a row would land in one shard and cause skew.
        return save(examples.rows.dropDuplicates(["turn"]))

    def _epoch(self, examples: DataFrame, state: np.ndarray) -> np.ndarray:
        """Run one epoch and return the sum of the per-shard deltas to ``state``."""
        initial_state = examples.sparkSession.sparkContext.broadcast(state)

        def train_shard(rows: pa.Table) -> pa.Table:
            z, n = np.rint(
                (self._train(rows, initial_state.value) - initial_state.value) / _UNIT
            ).astype(np.int64)
            changed = np.flatnonzero((z != 0) | (n != 0))
            return pa.table({"feature": changed, "z": z[changed], "n": n[changed]})

        deltas = examples.groupBy("shard").applyInArrow(
            train_shard, "feature long, z long, n long"
        )
        sums = (
            deltas.groupBy("feature").agg(*(F.sum(x).alias(x) for x in "zn")).toArrow()
        )
        total = np.zeros_like(state)
        total[:, np.asarray(sums["feature"])] = np.asarray(sums["z"]), np.asarray(
            sums["n"]
        )
        return total * _UNIT

    def _train(self, rows: pa.Table, state: np.ndarray) -> np.ndarray:
        """Return the updated ``z`` (adjusted gradient sums) and ``n`` (squared gradient sums)."""
        state = state.copy()
        all_z, all_n = state
        split_offsets = lengths_to_offsets(list_lengths(rows["features"]))[1:-1]
        features, values = (
            np.split(flatten_lists(rows[name]), split_offsets)
            for name in ("features", "values")
        )
        labels = np.asarray(rows["label"])
        _, unique_rows = np.unique(np.asarray(rows["turn"]), return_index=True)
        for row_idx in np.tile(unique_rows, self.passes):
            indices = features[row_idx].astype(np.intp)
            x = values[row_idx]
            z, n = all_z[indices], all_n[indices]
            weights = self._weights(z, n)
            gradient = (_sigmoid((weights * x).sum()) - labels[row_idx]) * x
            new_n = n + gradient * gradient
            all_z[indices] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
            all_n[indices] = new_n
        return state

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the closed-form weights that minimize the cumulative FTRL-Proximal objective."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
