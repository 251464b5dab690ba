"""Remove long duplicate byte strings from a corpus using sharded suffix arrays.

The suffix array is built in shards that each fit in one task. Suffixes are partitioned by their
minimizer, the minimum hash of a short seed within their leading bytes, so suffixes with the same
prefix are colocated. Consecutive suffixes usually share a minimizer and are shuffled as a single
piece of text. Pieces with a unique minimizer are filtered out before the shuffle.

Each shard is sorted in two stages, and adjacent suffixes with a long common prefix are duplicates.
A minimizer too frequent for one shard is salted across several. Each of those shards also submits
fingerprints of its distinct strings so that cross-shard duplicates are detected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame
from passagework.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    runs,
    window_hashes,
)
from passagework.llm.corpus import (
    Corpus,
    choose_group_count,
    build_lookup,
    save,
    expand_struct,
)
from passagework.llm.repeats import (
    SPAN_LIST_TYPE,
    CANDIDATE_SPANS_SCHEMA,
    Occurrences,
    RepeatSearch,
    Spans,
    describe_removal,
    to_global_bounds,
)
from passagework.llm.suffix_arrays import compute_lcp_array, two_stage_sort
from passagework.llm.texts import (
    Texts,
    uint64_windows,
    split_text_batches,
    to_struct_array,
    make_text_udf,
)

SHARD_BYTES = 512 << 10

_SEED_BYTES = 32
_PIECES_SCHEMA = "minimizer long, doc long, start long, piece binary"
_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPAN_LIST_TYPE}, kept_bytes binary"
)


def _hash_substrings(data: bytes, width: int, seed: int = 0) -> np.ndarray:
    """Hash every ``width``-byte substring of ``data``."""
    windows = uint64_windows(data)[: max(len(data) - 7, 0)]
    return window_hashes(mix_hash(windows ^ np.uint64(seed)), width, covered=8)


class _Pieces(NamedTuple):
    """Runs of ``count`` consecutive suffixes that share a minimizer, starting at byte ``at``."""

    minimizer: np.ndarray
    row: np.ndarray
    at: np.ndarray
    count: np.ndarray
    has_seed_twice: np.ndarray


@dataclass(frozen=True)
class _TextSplitter:
    """Splits texts into pieces by the minimizers of their ``length``-byte substrings."""

    length: int

    @property
    def seeds(self) -> int:
        """The number of seeds per substring, which is also the maximum suffix count per piece."""
        return self.length - min(_SEED_BYTES, max(8, self.length // 2)) + 1

    def minimizers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Yield each piece's minimizer, twice if the piece may contain an internal duplicate."""
        for batch in split_text_batches(batches):
            texts = Texts.of(batch["text"])
            pieces = self._cut(texts)
            n_copies = 1 + pieces.has_seed_twice
            minimizers, row_idx, starts, counts, _ = (
                np.repeat(values, n_copies) for values in pieces
            )
            spans = Spans(
                np.asarray(batch["doc"])[row_idx],
                starts - texts.offsets[row_idx],
                counts,
            )
            yield Occurrences.to_screen(minimizers, spans)

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the pieces that start within each document's ``bounds``, including their text."""
        for batch in split_text_batches(batches):
            texts = Texts.of(batch["text"])
            pieces, bounds = self._cut(texts), to_global_bounds(
                batch["bounds"], texts.offsets
            )
            in_bounds = np.searchsorted(bounds, pieces.at, "right") % 2 == 1
            minimizers, row_idx, starts, counts, _ = (
                values[in_bounds] for values in pieces
            )
            ends = starts + counts + self.length - 1
            content = [
                texts.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "minimizer": minimizers.view(np.int64),
                    "doc": np.asarray(batch["doc"])[row_idx],
                    "start": starts - texts.offsets[row_idx],
                    "piece": pa.array(content, pa.binary()),
                }
            )

    def _cut(self, texts: Texts) -> _Pieces:
        hashes = _hash_substrings(texts.data, self.length - self.seeds + 1)
        min_hashes, window = hashes, 1
        while window < self.seeds:
            step = min(window, self.seeds - window)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window = window + step

        starts, run_lengths = runs(min_hashes)
        n_parts = -(-run_lengths // self.seeds)
        starts = np.repeat(starts, n_parts) + self.seeds * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        limits = np.maximum(texts.offsets[1:] - self.length + 1, texts.offsets[:-1])
        splits = np.sort(np.concatenate([starts, texts.offsets, limits]))
        splits = splits[runs(splits)[0]]
        row_idx = np.searchsorted(texts.offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] < limits[row_idx]
        piece_starts = splits[:-1][in_bounds]
        piece_ends = splits[1:][in_bounds]
        row_idx = row_idx[in_bounds]

        # If the minimum seed leaves the window but the minimizer is unchanged, it occurred twice.
        min_exits = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
        has_seed_twice = np.searchsorted(min_exits, piece_ends - 1) > np.searchsorted(
            min_exits, piece_starts
        )
        return _Pieces(
            mix_hash(min_hashes[piece_starts]),
            row_idx,
            piece_starts,
            piece_ends - piece_starts,
            has_seed_twice,
        )


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of ``length`` UTF-8 bytes.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte
    ranges, end-exclusive) and ``kept_bytes``, which is binary as removal may split a character.

    Null text is treated as empty, and text shorter than ``length`` bytes is unchanged. Every row
    counts as an occurrence, so duplicate rows have their text removed. Ids may be null or
    non-unique. Long texts are never truncated, and empty input produces empty output. Result
    columns overwrite input columns of the same name; all other columns pass through.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    corpus = Corpus.of(docs, id_column, text_column)
    splitter = _TextSplitter(length)
    prefilter = RepeatSearch.sized(docs, 2 * corpus.text_bytes // splitter.seeds)
    candidates = prefilter.repeats(
        corpus.map_texts(
            lambda rows: prefilter.submit(splitter.minimizers(rows)),
            CANDIDATE_SPANS_SCHEMA,
        )
    )
    pieces = save(corpus.map_texts(splitter.pieces, _PIECES_SCHEMA, only=candidates))
    joined_df, repeats_column = corpus.with_facts(_search_shards(pieces, length))
    result = make_text_udf(_remove_byte_spans, _RESULT_SCHEMA)(
        corpus.text, F.col(repeats_column)["bounds"]
    )
    return expand_struct(joined_df, result).drop(corpus.key, repeats_column)


def _search_shards(pieces: MaterializedFrame, length: int) -> MaterializedFrame:
    part_bytes = SHARD_BYTES // 2
    n_parts = F.ceil(F.sum(F.octet_length("piece")) / part_bytes).alias("parts")
    hot_keys = save(
        pieces.rows.groupBy("minimizer").agg(n_parts).filter("parts > 1"),
        all=F.sum("parts"),
    )
    search = RepeatSearch.sized(
        pieces.rows, pieces.count + (hot_keys.facts["all"] or 0) * part_bytes
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_find_shard_repeats(rows, length, search)))

    salt = F.xxhash64("doc", "start")
    n_shards = choose_group_count(pieces.rows, pieces.bytes, SHARD_BYTES)
    shard = F.pmod(
        F.xxhash64("minimizer", F.pmod(salt, "parts")), F.lit(n_shards)
    ).alias("shard")
    is_split = F.col("parts").isNotNull().alias("is_split")
    sharded_df = build_lookup(hot_keys, "minimizer").join(pieces.rows, "left", salt)
    sharded_df = sharded_df.select(shard, "doc", "start", "piece", is_split)
    return search.repeats(
        sharded_df.groupBy("shard").applyInArrow(search_shard, CANDIDATE_SPANS_SCHEMA)
    )


def _find_shard_repeats(
    rows: pa.Table, length: int, search: RepeatSearch
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort a shard's distinct pieces; yield local duplicates and cross-shard candidates."""
    encoded = rows["piece"].combine_chunks().dictionary_encode()
    texts = Texts.of(encoded.dictionary)
    piece_idx = np.asarray(encoded.indices)
    suffix_array = two_stage_sort(texts.data, length)
    id_by_position = np.empty(len(suffix_array), np.int64)
    id_by_position[suffix_array] = np.cumsum(
        compute_lcp_array(texts.data, suffix_array, length) < length
    )

    counts = np.diff(texts.offsets)[piece_idx] - length + 1
    positions = concat_ranges(texts.offsets[piece_idx], counts)
    substring_ids = id_by_position[positions]
    row_offsets = lengths_to_offsets(counts)

    def build_spans(indices: np.ndarray, n_substrings: np.ndarray) -> Spans:
        row_idx = np.searchsorted(row_offsets, indices, "right") - 1
        start = np.asarray(rows["start"])[row_idx] + indices - row_offsets[row_idx]
        return Spans(np.asarray(rows["doc"])[row_idx], start, n_substrings + length - 1)

    is_repeat = np.bincount(substring_ids)[substring_ids] > 1
    starts, run_lengths = runs(
        np.repeat(np.arange(1, len(counts) + 1), counts) * is_repeat
    )
    yield search.settle(build_spans(starts, run_lengths).take(is_repeat[starts]))

    salted_idx = np.flatnonzero(np.repeat(np.asarray(rows["is_split"]), counts))
    if len(salted_idx):
        distinct_idx = salted_idx[
            np.unique(substring_ids[salted_idx], return_index=True)[1]
        ]
        hashes = (
            _hash_substrings(texts.data, length, seed)[positions[distinct_idx]]
            for seed in (0, 2**64 - 1)
        )
        yield from search.submit(
            [
                Occurrences(
                    *hashes, *build_spans(distinct_idx, np.ones_like(distinct_idx))
                )
            ]
        )


def _remove_byte_spans(column: pa.Array, bounds: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(column)
    kept_bytes = texts.without(to_global_bounds(bounds, texts.offsets))
    return to_struct_array(
        n_bytes=np.diff(texts.offsets),
        **describe_removal(bounds),
        kept_bytes=kept_bytes,
    )
