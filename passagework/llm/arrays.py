"""NumPy and Arrow helpers used inside tasks: hashing, run-length encoding and list arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two odd multipliers of the SplitMix64 generator.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Number of records a task sorts at a time, on either side of a shuffle.
BUCKET_RECORDS = 600_000


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective bit mixer."""
    mixed = values.view(np.uint64) + _SECOND
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of ``width`` items, given hashes of ``covered`` items each."""
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * _FIRST
        combined ^= combined >> 32
        combined *= _SECOND
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], np.diff(bounds)


def bounds_to_mask(bounds: np.ndarray, size: int) -> np.ndarray:
    """Build a mask of length ``size`` from ascending ``bounds`` that alternate start and end."""
    segment_lengths = np.diff(bounds, prepend=0, append=size)
    return np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists. Hashes become signed, as Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten Arrow lists into one NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return np.asarray(pc.list_value_length(lists).fill_null(0))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket based on its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of arrays per bucket, which shuffles faster than individual rows."""
    order = np.argsort(bucket, kind="stable")
    starts, lengths = runs(bucket[order])
    arrays = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int64), **arrays})


def with_constant_column(
    batch: pa.RecordBatch, name: str, value: bool | str
) -> pa.RecordBatch:
    """Append a column with the constant ``value`` to ``batch``."""
    return batch.append_column(name, pa.repeat(value, batch.num_rows))


def coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Merge consecutive chunks of parallel arrays until they reach ``BUCKET_RECORDS`` records."""
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= BUCKET_RECORDS:
            merged = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_records = 0
            yield merged
    if num_records:
        yield list(map(np.concatenate, zip(*buffer)))
