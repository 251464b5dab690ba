"""Deduplicate repeated passages across a corpus using difference-cover sampling.

A difference cover is a set of residues whose pairwise differences include every residue modulo a
period. For any two copies of a window, there is therefore an offset smaller than the period at
which both land on a cover position. Hashing a short anchor at only those positions finds every
long match. Duplicate anchors are then extended to the full windows around them and compared.
Occurrence pairs are never generated, so the work is linear regardless of the number of duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.arrays import list_lengths, mix_hash, concat_ranges, window_hashes
from passagework.llm.corpus import Corpus, expand_struct
from passagework.llm.repeats import (
    SPAN_LIST_TYPE,
    CANDIDATE_SPANS_SCHEMA,
    Occurrences,
    RepeatSearch,
    Spans,
    describe_removal,
    to_global_bounds,
)
from passagework.llm.texts import (
    Texts,
    split_text_batches,
    to_struct_array,
    make_text_udf,
)

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would match by chance, wasting work on extending false positives.
_MIN_ANCHOR_WORDS = 8
_BYTES_PER_WORD = 5
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPAN_LIST_TYPE}, kept_text string"
)


@dataclass(frozen=True)
class DifferenceCover:
    """The sparsest difference cover that supports windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        max_period = max(1, self.window - _MIN_ANCHOR_WORDS + 1)
        return max(period for period in DIFFERENCE_COVERS if period <= max_period)

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Yield the anchors at cover positions, with the starts of the windows containing them."""
        is_covered = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in split_text_batches(batches):
            words = Texts.of(batch["text"]).words()
            starts = words.window_starts(self.anchor_words)
            row_idx = words.rows[starts]
            positions = starts - words.offsets[row_idx]
            mask = (
                is_covered[positions % self.period]
                & (words.counts >= self.window)[row_idx]
            )
            starts = starts[mask]
            row_idx = row_idx[mask]
            positions = positions[mask]
            hashes = words.hashes[starts]
            for step in range(1, self.anchor_words):
                hashes = mix_hash(hashes) + words.hashes[starts + step]
            min_start = np.maximum(positions - self.period + 1, 0)
            max_start = np.minimum(positions, words.counts[row_idx] - self.window)
            spans = Spans(
                np.asarray(batch["doc"])[row_idx], min_start, max_start - min_start + 1
            )
            yield Occurrences.to_screen(hashes, spans)

    def extensions(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Occurrences]:
        """Yield the full windows that start within each document's ``bounds``."""
        for batch in split_text_batches(batches):
            words = Texts.of(batch["text"]).words()
            bounds = to_global_bounds(batch["bounds"], words.offsets)
            starts = concat_ranges(bounds[::2], bounds[1::2] - bounds[::2])
            row_idx = words.rows[starts]
            yield Occurrences(
                route=window_hashes(mix_hash(words.hashes), self.window)[starts],
                fingerprint=window_hashes(words.hashes, self.window)[starts],
                doc=np.asarray(batch["doc"])[row_idx],
                start=starts - words.offsets[row_idx],
                length=np.full(len(starts), self.window),
            )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Words are split on ASCII
    whitespace and compared without normalization. Adds ``n_words``, ``n_removed``,
    ``removed_spans`` (word positions, end-exclusive) and ``kept_text``, which preserves formatting.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count
    as one document and get the same result. Rows whose id is null or shared by different texts are
    ordered last. Long texts are never truncated, and empty input produces empty output. Result
    columns overwrite input columns of the same name; all other columns pass through.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus.of(docs, id_column, text_column)
    cover = DifferenceCover(window)
    est_words = corpus.text_bytes // _BYTES_PER_WORD

    prefilter = RepeatSearch.sized(
        docs, est_words * len(DIFFERENCE_COVERS[cover.period]) // cover.period
    )
    candidates = prefilter.repeats(
        corpus.map_texts(
            lambda batches: prefilter.submit(cover.anchors(batches)),
            CANDIDATE_SPANS_SCHEMA,
        )
    )
    search = RepeatSearch.sized(docs, est_words, spare_first=True)
    repeats = search.repeats(
        corpus.map_texts(
            lambda batches: search.submit(cover.extensions(batches)),
            CANDIDATE_SPANS_SCHEMA,
            candidates,
        )
    )
    joined_df, repeats_column = corpus.with_facts(repeats)
    result = make_text_udf(_remove_word_spans, _RESULT_SCHEMA)(
        corpus.text, F.col(repeats_column)["bounds"]
    )
    return expand_struct(joined_df, result).drop(corpus.key, repeats_column)


def _remove_word_spans(column: pa.Array, bounds: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(column)
    words = texts.words()
    # A word span ends at the start of the next word or at the end of its text.
    byte_bounds = np.append(words.starts, len(texts.data))[
        to_global_bounds(bounds, words.offsets)
    ]
    byte_bounds = np.minimum(
        byte_bounds, np.repeat(texts.offsets[1:], list_lengths(bounds))
    )
    kept_text = texts.without(byte_bounds).view(pa.string())
    return to_struct_array(
        n_words=words.counts, **describe_removal(bounds), kept_text=kept_text
    )
