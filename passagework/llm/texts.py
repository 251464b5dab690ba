"""Vectorized operations on a text column stored as one byte buffer, avoiding per-word loops."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from passagework.llm.arrays import (
    bounds_to_mask,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from passagework.session import ship_package

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 256 << 10

WHITE_SPACE = b" \t\n\v\f\r"
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

_LONG_STRING = 32
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each offset through ``len(data)``, with zero padding."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def matches(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes flagged in the 256-entry ``lookup_table``."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def count(self, lookup_table: bytes) -> np.ndarray:
        """Count the bytes in each text that are flagged in ``lookup_table``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.matches(lookup_table)), self.offsets)
        )

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize each text into maximal runs of the bytes flagged in ``word_bytes``."""
        is_word_byte = self.matches(word_bytes)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        windows = uint64_windows(self.data)
        lengths = ends - starts
        hashes = mix_hash(
            mix_hash(lengths) ^ windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        )
        active = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_STRING, 8):
            remaining = lengths[active] - offset
            chunks = (
                windows[starts[active] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[active] = mix_hash(hashes[active] ^ chunks)
            active = active[remaining > 8]
        bounds = zip(starts[active].tolist(), ends[active].tolist())
        long_hashes = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in bounds
        )
        hashes[active] = np.fromiter(long_hashes, np.uint64, len(active))
        return hashes

    def without(self, bounds: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the non-empty byte ranges ``[start, end, ...]`` removed."""
        kept_bytes = np.frombuffer(self.data, np.uint8)[
            ~bounds_to_mask(bounds, len(self.data))
        ]
        starts, ends = bounds[::2], bounds[1::2]
        offsets = (
            self.offsets
            - lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        return to_binary_array(kept_bytes, offsets)


@dataclass(frozen=True)
class Words:
    """Word byte ranges in ``texts``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])


def row_slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> list[slice]:
    """Group consecutive rows into slices of about ``target_size``, without splitting any row."""
    starts, lengths = runs(lengths_to_offsets(sizes)[:-1] // target_size)
    return [slice(start, start + length) for start, length in zip(starts, lengths)]


def _text_slices(column: pa.Array) -> list[slice]:
    return row_slices(np.asarray(pc.binary_length(column).fill_null(0)))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _text_slices(batch["text"]))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""
    ship_package(SparkSession.active())

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = _text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
