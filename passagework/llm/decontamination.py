"""Detect benchmark contamination in a corpus using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, so any match contains at least one
unchanged. Tasks look up the segments among the word n-grams of their texts, then compute the exact
edit distance around each hit with Myers's bit-parallel algorithm (1999). The corpus is never
shuffled: the benchmark is broadcast in blocks of bounded size, with one scan per block.

Edits are counted in words. Case, punctuation and spacing are ignored, and in scripts written
without spaces each character is a word.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from passagework.llm.arrays import lengths_to_offsets, concat_ranges, window_hashes
from passagework.llm.corpus import (
    Corpus,
    column,
    save,
    unused_column_name,
    expand_struct,
)
from passagework.llm.repeats import Spans
from passagework.llm.texts import (
    Texts,
    Words,
    row_slices,
    split_text_batches,
    to_struct_array,
    make_text_udf,
)
from passagework.session import ship_package

BLOCK_BYTES = 16 << 20

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_BREAK = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM\x00-\x7f]"
_FILTER_BITS = 22
_SPARE_PIECES = 3
# Each additional word is assumed to make a segment this many times rarer in the corpus.
_RARITY_PER_WORD = 8.0


def least_edits(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    One column of the distance matrix is stored as two bit vectors: its +1 and -1 vertical deltas.
    """
    symbol_masks = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        if not min_distance:
            break
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _tokenize_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BREAK, r" \1 "
    )
    return Texts.of(normalized).words(_WORD_BYTES)


class _PieceIndex:
    """An index of the segments in one block of benchmark items, sorted by hash."""

    def __init__(self, items: pa.Table, error_rate: Fraction):
        words = _tokenize_words(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.words = words.hashes
        self.offsets = words.offsets
        self.sizes = words.counts
        self.budgets = self.sizes * error_rate.numerator // error_rate.denominator

        item, start, width, hashes = self._rarest_pieces()
        self.widths = np.unique(width).tolist()
        self.vocabulary = np.unique(_word_keys(words.rows, self.words))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.item = item[order]
        self.start = start[order]
        self.may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self.may_hold[hashes >> 64 - _FILTER_BITS] = True

    def _rarest_pieces(self) -> list[np.ndarray]:
        """Choose the most selective segments and return the item, start, width and hash of each.

        Any ``k + 1`` non-overlapping segments are sufficient. An item can therefore be split into a
        few more, to drop those that many items share, such as a common question prefix.
        """
        splits = [self._cut(num_extra) for num_extra in range(_SPARE_PIECES + 1)]
        costs = [np.bincount(item, cost, len(self.sizes)) for item, *_, cost in splits]
        best_split = np.argmin(costs, axis=0)
        selected = [
            [values[best_split[split[0]] == i] for values in split[:-1]]
            for i, split in enumerate(splits)
        ]
        return list(map(np.concatenate, zip(*selected)))

    def _cut(self, num_extra: int) -> list[np.ndarray]:
        """Split items evenly, dropping the ``num_extra`` costliest segments. Return costs last."""
        counts = np.minimum(self.budgets + 1 + num_extra, self.sizes)
        item = np.repeat(np.arange(len(counts)), counts)
        ordinal = concat_ranges(0 * counts, counts)
        start, end = (
            (ordinal + step) * self.sizes[item] // counts[item] for step in (0, 1)
        )
        hashes = np.zeros(len(item), np.uint64)
        for width in np.unique(end - start).tolist():
            has_width = end - start == width
            hashes[has_width] = window_hashes(self.words, width)[
                (self.offsets[item] + start)[has_width]
            ]
        _, inverse, frequencies = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        cost = frequencies[inverse] * _RARITY_PER_WORD ** (start - end)
        selected = np.lexsort((cost, item))[ordinal <= self.budgets[item]]
        return [values[selected] for values in (item, start, end - start, hashes, cost)]

    def matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        row, item, edits = self._search(docs["text"])
        columns = [
            docs["doc_id"].take(row),
            self.ids.take(item),
            self.sizes[item],
            edits,
        ]
        return pa.record_batch(columns, ["doc_id", "item_id", "item_words", "edits"])

    def tally(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's count of matched ``items`` and minimum ``edits`` (null if none)."""
        row, _, edits = self._search(texts)
        item_counts = np.bincount(row, minlength=len(texts))
        min_edits = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_edits, row, edits)
        return to_struct_array(
            items=item_counts, edits=pa.array(min_edits, mask=item_counts == 0)
        )

    def _search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and minimum edit distance of every match."""
        words, min_edits = _tokenize_words(texts), {}
        candidates = self._with_enough_words(self._around_hits(words), words)
        for pair_id, start, length in zip(*(values.tolist() for values in candidates)):
            item = pair_id % len(self.ids)
            pattern = self.words[self.offsets[item] : self.offsets[item + 1]]
            edits = least_edits(
                pattern.tolist(), words.hashes[start : start + length].tolist()
            )
            if edits <= min_edits.get(pair_id, self.budgets[item]):
                min_edits[pair_id] = edits
        row, item = np.divmod(np.fromiter(min_edits, np.int64), len(self.ids))
        return row, item, np.fromiter(min_edits.values(), np.int64)

    def _around_hits(self, words: Words) -> Spans:
        """Return candidate spans around segment hits, keyed by a (text, item) pair id."""
        candidates = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            hashes = window_hashes(words.hashes, width)
            pos = np.flatnonzero(
                self.may_hold[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
            )
            lo, hi = (
                self.hashes.searchsorted(hashes[pos], side)
                for side in ("left", "right")
            )
            pos, segment = np.repeat(pos, hi - lo), concat_ranges(lo, hi - lo)
            row = words.rows[pos]
            item = self.item[segment]
            item_start = pos - self.start[segment]
            start = np.maximum(item_start - self.budgets[item], words.offsets[row])
            end = np.minimum(
                item_start + self.sizes[item] + self.budgets[item],
                words.offsets[row + 1],
            )
            candidates.append([row * len(self.ids) + item, start, end - start])
        return Spans(*np.concatenate(candidates, axis=1)).merged()

    def _with_enough_words(self, candidates: Spans, words: Words) -> Spans:
        """Filter to spans that share enough words with their item to meet its edit budget."""
        pair_id, start, length = candidates
        item = pair_id % len(self.ids)
        overlap = np.zeros(len(pair_id), np.int64)
        for batch in row_slices(length):
            hashes = words.hashes[concat_ranges(start[batch], length[batch])]
            keys = _word_keys(item[batch].repeat(length[batch]), hashes)
            in_item = (
                self.vocabulary.take(self.vocabulary.searchsorted(keys), mode="clip")
                == keys
            )
            overlap[batch] = np.diff(
                lengths_to_offsets(in_item)[lengths_to_offsets(length[batch])]
            )
        return candidates.take(overlap >= self.sizes[item] - self.budgets[item])


def _word_keys(items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return items << 32 | (hashes >> 32).view(np.int64)


class _BenchmarkBlocks:
    """Deduplicated benchmark items, split into ``count`` blocks small enough to broadcast."""

    def __init__(self, benchmark: DataFrame, error_rate: float):
        if not 0 <= error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")
        ship_package(benchmark.sparkSession)
        text = F.make_valid_utf8("text").alias("text")
        items = save(benchmark.select("item_id", text).distinct())
        self._items = items.rows
        self._rate = Fraction(error_rate).limit_denominator(10_000)
        self.count = max(1, -(-items.bytes // BLOCK_BYTES))

    def broadcast(self, number: int) -> Broadcast:
        """Build and broadcast the ``_PieceIndex`` for one block."""
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.count))
        index = _PieceIndex(
            self._items.filter(block_id == number).toArrow(), self._rate
        )
        return self._items.sparkSession.sparkContext.broadcast(index)

    def scan(self, search: Callable[[Broadcast], DataFrame]) -> DataFrame:
        """Union the ``search`` results of all blocks. Executors hold only one block at a time."""
        results = []
        for index in map(self.broadcast, range(self.count)):
            results.append(save(search(index)).rows)
            index.unpersist()
        return reduce(DataFrame.union, results)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``item_words`` and minimum ``edits`` per document-item match.

    ``benchmark`` must have ``item_id`` and ``text``. An item's edit budget is ``error_rate`` times
    its word count, rounded down. Texts and items with no words never match. Ids pass through
    unchanged, including nulls. Duplicate document rows are each reported, while duplicate
    benchmark rows are reported once.
    """
    text = F.make_valid_utf8(column(text_column)).alias("text")
    texts_df = docs.select(column(id_column).alias("doc_id"), text)
    schema = StructType(
        [texts_df.schema["doc_id"], benchmark.schema["item_id"]]
    ).toNullable()
    schema = schema.add("item_words", LongType()).add("edits", LongType())

    def search_block(index: Broadcast) -> DataFrame:
        return texts_df.mapInArrow(
            lambda batches: map(index.value.matches, split_text_batches(batches)),
            schema,
        )

    return _BenchmarkBlocks(benchmark, error_rate).scan(search_block)


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and ``least_edits`` (null if no match).

    Every row is returned and evaluated on its own text, even if ids are null or duplicated. If the
    benchmark fits in one block, rows are flagged in a single scan without a join. Otherwise, the
    per-block results are aggregated by id and joined back.

    Texts are never truncated, and empty input produces empty output. Result columns overwrite
    input columns of the same name, and all other columns pass through.
    """
    blocks = _BenchmarkBlocks(benchmark, error_rate)
    text = F.make_valid_utf8(column(text_column))

    def compute_stats(index: Broadcast) -> Column:
        return make_text_udf(
            lambda texts: index.value.tally(texts), "items long, edits long"
        )(text)

    if blocks.count == 1:
        stats_column = unused_column_name(docs, "facts")
        annotated_df = docs.withColumn(stats_column, compute_stats(blocks.broadcast(0)))
    else:
        annotated_df, stats_column = _with_total_leak_stats(
            Corpus.of(docs, id_column, text_column), blocks, compute_stats
        )
    item_count = F.coalesce(F.col(stats_column)["items"], F.lit(0))
    result = F.struct(
        (item_count > 0).alias("contaminated"),
        item_count.alias("n_items"),
        F.col(stats_column)["edits"].alias("least_edits"),
    )
    return expand_struct(annotated_df, result).drop(stats_column)


def _with_total_leak_stats(
    corpus: Corpus,
    blocks: _BenchmarkBlocks,
    compute_stats: Callable[[Broadcast], Column],
) -> tuple[DataFrame, str]:
    """Return the rows with a struct of stats across all blocks (null if no match), and its name."""

    def search_block(index: Broadcast) -> DataFrame:
        stats_df = corpus.rows.select(corpus.key, compute_stats(index)).toDF(
            "doc", "tally"
        )
        # Exploding a one-element array prevents predicate pushdown, which would run the UDF twice.
        return (
            stats_df.select("doc", F.inline(F.array("tally")))
            .filter("items > 0")
            .distinct()
        )

    aggregates = F.sum("items").alias("items"), F.min("edits").alias("edits")
    annotated_df, stats_column = corpus.with_facts(
        save(blocks.scan(search_block).groupBy("doc").agg(*aggregates))
    )
    return annotated_df.drop(corpus.key), stats_column
