"""Sorted streams of phrase counts, using the layout of external-memory n-gram model estimation.

A ``phrase`` is a label followed by words, each terminated by a space. In byte order, a phrase
therefore sorts directly before its extensions. Counting becomes a scan of a sorted stream, and
joining phrases to their subphrases becomes a merge of streams (Heafield et al., 2013). Spark sorts
into equal-sized range partitions, so a skewed word or label is spread over as many tasks as needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame
from passagework.llm.arrays import to_list_array, lengths_to_offsets, runs
from passagework.llm.corpus import MAX_TASKS, choose_group_count, save
from passagework.llm.texts import Texts, to_binary_array, row_slices
from passagework.session import limit_batch_bytes, ship_package

# Bytes of input text per pre-aggregated run before the shuffle, and per range partition after it.
RUN_BYTES = 2 << 20
RANGE_BYTES = 8 << 20
# Number of phrases that one merge holds in memory.
BLOCK_PHRASES = 100_000

_COUNTS_SCHEMA = "phrase string, count long"
_MERGED_SCHEMA = "phrase string, counts array<long>, extension long"
_SPACE = bytes(byte == ord(" ") for byte in range(256))


def count_phrases(
    texts: DataFrame, breaks: bytes, max_words: int, min_count: int
) -> MaterializedFrame:
    """Count each ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times.

    ``texts`` has a ``text`` column and a ``label`` column without spaces. Words are split on
    spaces, tabs and the ASCII characters in ``breaks``, and A-Z is lowercased. Phrases never span a
    break. A bare label is the zero-word phrase, and its ``count`` is the label's total word count.

    Only the longest phrase starting at each word is sorted. Shorter phrases are counted as common
    prefixes of consecutive rows (Berberich and Bedathur, 2013), so rare phrases are never shuffled
    separately.
    """
    ship_package(texts.sparkSession)
    limit_batch_bytes(texts.sparkSession)

    def count_partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
            for row_slice in row_slices(sizes, RUN_BYTES):
                yield _count_windows(batch[row_slice], breaks, max_words)

    def count_partition_prefixes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_count_prefixes(batch, min_count) for batch in batches if len(batch))

    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    num_partitions = min(
        choose_group_count(texts, total_bytes or 0, RANGE_BYTES), MAX_TASKS
    )
    partial_counts = _sort_by_phrase(
        texts.mapInArrow(count_partition_windows, _COUNTS_SCHEMA), num_partitions
    ).mapInArrow(count_partition_prefixes, _COUNTS_SCHEMA)
    totals = partial_counts.groupBy("phrase").agg(F.sum("count").alias("count"))
    return save(totals.filter(F.col("count") >= min_count))


def with_prefix_counts(counts: DataFrame, num_partitions: int) -> DataFrame:
    """Return each ``phrase`` with its prefix ``counts`` (0, 1, 2... words) and ``extension``.

    ``extension`` is the highest count among the phrase's one-word extensions, or 0 if the input
    has none. The input must include all prefixes of each phrase. The sorted stream is split into
    blocks, and the prefixes of each block's first phrase are copied in from earlier blocks.
    """
    block = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(BLOCK_PHRASES)
    )
    sorted_df = save(
        _sort_by_phrase(counts, num_partitions).withColumn("block", block)
    ).rows
    depths = F.sequence(F.lit(1), F.size(phrase_words(F.col("first"))) + 1)
    prefixes = F.transform(depths, lambda depth: _phrase_prefix(F.col("first"), depth))
    boundary_prefixes = (
        sorted_df.groupBy("block")
        .agg(F.min("phrase").alias("first"))
        .withColumn("phrase", F.explode(prefixes))
        .filter("phrase != first")
        .join(sorted_df.drop("block").hint("merge"), "phrase")
    )
    return (
        sorted_df.union(boundary_prefixes.select(sorted_df.columns))
        .groupBy("block")
        .applyInArrow(lambda rows: _merge_streams(rows), _MERGED_SCHEMA)
        .groupBy("phrase")
        .agg(F.max("counts").alias("counts"), F.max("extension").alias("extension"))
    )


def phrase_label(phrase: Column) -> Column:
    return F.substring_index(phrase, " ", 1)


def phrase_words(phrase: Column) -> Column:
    tokens = F.split(phrase, " ")
    return F.slice(tokens, 2, F.size(tokens) - 2)


def reverse_phrase(phrase: Column) -> Column:
    """Reverse the words of a phrase, so that its suffixes become prefixes."""
    return F.concat_ws(
        " ", phrase_label(phrase), F.reverse(phrase_words(phrase)), F.lit("")
    )


def _phrase_prefix(phrase: Column, count: Column) -> Column:
    return F.concat_ws(" ", F.slice(F.split(phrase, " "), 1, count), F.lit(""))


def _sort_by_phrase(rows: DataFrame, num_partitions: int) -> DataFrame:
    return rows.repartitionByRange(num_partitions, "phrase").sortWithinPartitions(
        "phrase"
    )


def _count_windows(rows: pa.RecordBatch, breaks: bytes, width: int) -> pa.RecordBatch:
    """Count the longest phrase starting at each word, returning distinct phrases in sort order."""
    texts = Texts.of(pc.ascii_lower(rows["text"]))
    word_bytes = bytes(byte not in b" \t" + breaks for byte in range(256))
    words = texts.words(word_bytes)
    break_offsets = np.flatnonzero(
        texts.matches(bytes(byte in breaks for byte in range(256)))
    )
    starts, sizes = runs(np.searchsorted(break_offsets, words.starts) + words.rows)
    remaining_words = np.repeat(starts + sizes, sizes) - np.arange(len(words))

    word_data = np.frombuffer(texts.data, np.uint8)[texts.matches(word_bytes)]
    word_array = to_binary_array(
        word_data, lengths_to_offsets(words.ends - words.starts)
    )
    encoded = pa.concat_arrays(
        [rows["label"].cast(pa.binary()), word_array]
    ).dictionary_encode()
    vocab = pc.binary_join_element_wise(encoded.dictionary, b"", b" ")
    ranks = np.asarray(pc.rank(vocab)).astype(np.int32)[np.asarray(encoded.indices)]
    label_ranks, ranks = np.split(ranks, [len(texts)])
    shifted_ranks = (
        np.roll(ranks, -offset) * (remaining_words > offset) for offset in range(width)
    )
    windows = np.column_stack([label_ranks[words.rows], *shifted_ranks])

    keys = np.zeros(len(words), np.int64)
    base = len(vocab) + 1
    for column in windows.T:
        if int(keys.max(initial=0)) * base >= 1 << 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    order = np.argsort(keys)
    starts, counts = runs(keys[order])
    windows = windows[order[starts]]
    token_lists = to_list_array(
        vocab.sort().take(windows[windows > 0] - 1), (windows > 0).sum(axis=1)
    )
    return pa.record_batch(
        {"phrase": pc.binary_join(token_lists, b"").cast("string"), "count": counts}
    )


def _count_prefixes(windows: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    """Count prefixes of sorted windows, keeping frequent ones and those that may span batches."""
    texts = Texts.of(windows["phrase"])
    weights = np.asarray(windows["count"])
    offsets = np.append(0, np.flatnonzero(texts.matches(_SPACE)) + 1)
    tokens = to_binary_array(np.frombuffer(texts.data, np.uint8), offsets)
    first_token = np.searchsorted(offsets, texts.offsets)
    depths = np.diff(first_token)
    phrases = []
    counts = []
    shares_prefix = np.arange(len(texts)) > 0
    for depth in range(depths.max()):
        has_token = depths > depth
        shares_prefix &= has_token & np.roll(has_token, 1)
        candidates = np.flatnonzero(shares_prefix)
        current, previous = (
            tokens.take(first_token[idx] + depth)
            for idx in (candidates, candidates - 1)
        )
        shares_prefix[candidates] = np.asarray(pc.equal(current, previous))

        starts = np.flatnonzero(has_token & ~shares_prefix)
        totals = np.add.reduceat(weights * has_token, starts)
        keep_mask = totals >= min_count
        keep_mask[[0, -1]] = True
        idx = first_token[starts[keep_mask]]
        phrases += [
            texts.data[start:end]
            for start, end in zip(offsets[idx], offsets[idx + depth + 1])
        ]
        counts += totals[keep_mask].tolist()
    return pa.record_batch({"phrase": pa.array(phrases, pa.string()), "count": counts})


def _merge_streams(block: pa.Table) -> pa.Table:
    """Compute prefix and extension counts by merging the streams of consecutive phrase lengths.

    In sort order, a phrase's parent is the nearest preceding phrase that is one word shorter.
    """
    block = block.sort_by("phrase")
    phrase_counts = np.asarray(block["count"])
    depths = np.asarray(pc.count_substring(block["phrase"], " "))
    counts = np.zeros((len(phrase_counts), depths.max()), np.int64)
    extension = np.zeros_like(phrase_counts)
    counts[np.arange(len(phrase_counts)), depths - 1] = phrase_counts
    for depth in range(1, depths.max()):
        parents = np.maximum.accumulate(
            np.arange(len(phrase_counts)) * (depths == depth)
        )
        children = np.flatnonzero(depths == depth + 1)
        counts[children, :depth] = counts[parents[children], :depth]
        np.maximum.at(extension, parents[children], phrase_counts[children])
    columns = [block["phrase"], to_list_array(counts[counts > 0], depths), extension]
    return pa.table(columns, ["phrase", "counts", "extension"])
