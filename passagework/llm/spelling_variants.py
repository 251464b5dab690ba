"""Group spelling variants under a canonical spelling that is much more frequent in the corpus.

Two words at edit distance 1 match exactly in one half. Every word is therefore searched twice in a
bidirectional FM-index: one half is matched exactly, and the match is extended across the other with
one edit. The vocabulary is sharded by the exact half, so each task indexes only the words that its
own searches can match. If too many words share a half, the other half is bisected to reduce skew.
Neighbours are aggregated within each shard, so word pairs are never shuffled.
"""

import re
from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import digest, lower_ascii
from passagework.llm.components import compress_paths
from passagework.llm.corpus import (
    join_as_struct,
    column,
    choose_group_count,
    build_lookup,
    save,
    unused_column_name,
    expand_struct,
)
from passagework.llm.fm_index import LEFT, RIGHT, FmIndex
from passagework.session import ship_package

# Body of a regex character class matching ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Number of characters indexed per task, and number of searches run against the index per batch.
SHARD_LETTERS = 600_000
_SEARCH_BATCH_SIZE = 8192
# Two halves for each of two lengths.
_SHARDS_PER_WORD = 4

_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def find_spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Extract and count the words in ``docs``, then run ``group_variants``, all with defaults."""
    texts = docs.select(column(text_column).alias("text"))
    return group_variants(count_words(explode_words(texts)))


def explode_words(
    docs: DataFrame,
    text_column: str = "text",
    letters: str = LATIN_LETTERS,
    min_length: int = 7,
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    ``word`` replaces the text column and any existing ``word`` column. Other columns are preserved.
    Null and empty texts produce no rows, and long texts are not truncated.
    """
    matches = F.regexp_extract_all(
        column(text_column), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    other_cols = map(column, docs.drop(column(text_column), "word").columns)
    words = docs.select(*other_cols, F.explode(matches).alias("word"))
    return words.withColumn("word", lower_ascii("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Count each ``word`` of at least ``min_length`` code points, keeping ``n >= min_count``.

    Duplicate rows are all counted, and null words are dropped. Other columns are ignored.
    """
    long_words = occurrences.filter(F.length("word") >= max(1, min_length))
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Map each ``word``, given its count ``n``, to its canonical spelling.

    ``n_near`` counts the neighbours that differ by one inserted, deleted or substituted code point.
    The most frequent neighbour (ties broken by code-point order) is the word's ``form`` if its
    count ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. Following
    ``form`` links transitively gives the ``root``, the canonical spelling of the group.

    Words are compared without truncation, and the counts of duplicate words are summed. Rows with a
    null or empty word or without a positive count are dropped. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    ship_package(vocabulary.sparkSession)
    word_counts = (
        vocabulary.filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = save(word_counts, letters=F.sum(F.length("word")))
    n_indexed_chars = _SHARDS_PER_WORD * (words.facts["letters"] or 0)
    n_shards = choose_group_count(words.rows, n_indexed_chars, SHARD_LETTERS)
    best_neighbour = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best"))
    neighbours = (
        _build_search_ranges(words.rows)
        .withColumn("shard", F.pmod(_exact_match_hash(), F.lit(n_shards)))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda table: _search_shard(table), _NEIGHBOURS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour.alias("best"))
    )
    best_n = -F.col("best.rarity")
    meets_ratio = best_n >= min_ratio * F.col("n").cast("decimal(20)")
    forms = save(
        words.rows.join(neighbours, "word", "left").select(
            "word",
            F.when(meets_ratio, F.col("best.best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_ratio, best_n).alias("form_n"),
        )
    ).rows
    roots = compress_paths(
        save(forms.dropna(subset="form").selectExpr("word AS node", "form AS root"))
    )
    roots = build_lookup(replace(roots, rows=roots.rows.toDF("word", "root")), "word")
    return roots.join(forms, "left", salt=F.col("n")).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def normalize_spelling(
    docs: DataFrame,
    groups: DataFrame,
    text_column: str = "text",
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Replace each ``word`` in ``groups`` with its ``root``, counting changes in ``n_respelled``.

    Uppercase and capitalized words keep their casing, and the rest of the text is unchanged. Null
    texts stay null, and long texts are not truncated. All rows, including duplicates, are returned
    with their other columns. A task receives only the variants found in the texts it rewrites.
    """
    ship_package(docs.sparkSession)
    text = column(text_column)
    pattern = f"[{letters}]+"
    variants = (
        groups.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    words = F.array_distinct(F.regexp_extract_all(lower_ascii(text), F.lit(pattern), 0))
    doc_words = docs.select(digest(text).alias("key"), words.alias("words"))
    doc_words = doc_words.select("key", F.explode("words").alias("word"))
    matched = build_lookup(save(variants), "word").join(
        doc_words, salt=F.xxhash64("key")
    )
    variants_by_text = save(
        matched.groupBy("key").agg(F.collect_set(F.struct("word", "root")).alias("own"))
    )

    def normalize_batch(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        results = [
            _replace_variants(
                text, {pair["word"]: pair["root"] for pair in pairs or ()}, pattern
            )
            for text, pairs in zip(texts.to_pylist(), replacements.to_pylist())
        ]
        return pa.array(results, pa.struct({"text": pa.string(), "count": pa.int64()}))

    temp_col = unused_column_name(docs, "variants")
    joined = join_as_struct(
        docs, digest(text), build_lookup(variants_by_text, "key"), temp_col
    )
    result = F.arrow_udf(normalize_batch, "text string, count long")(
        text, F.col(temp_col)["own"]
    )
    fields = F.col(temp_col)["text"].alias(text_column), F.col(temp_col)["count"].alias(
        "n_respelled"
    )
    return expand_struct(joined.withColumn(temp_col, result), F.struct(*fields)).drop(
        temp_col
    )


def _replace_variants(
    text: str | None, roots: dict[str, str], pattern: str
) -> tuple[str | None, int]:
    if not roots:
        return text, 0
    parts = re.split(f"({pattern})", text)
    n_replaced = 0
    for i in range(1, len(parts), 2):
        original = parts[i]
        if root := roots.get(original.translate(_LOWER)):
            n_upper = len(root) if original.isupper() else int(original[0].isupper())
            parts[i] = root[:n_upper].upper() + root[n_upper:]
            n_replaced += parts[i] != original
    return "".join(parts), n_replaced


def _build_search_ranges(words: DataFrame) -> DataFrame:
    """Return a row for each word and range [``start``, ``end``) in which a search allows an edit.

    Ranges are relative to a query word of ``length`` characters. Each word is emitted for its own
    length and for that length plus one, so it can match a longer query after a deletion.
    """
    word_length = F.length("word")
    with_lengths = words.withColumn(
        "length", F.explode(F.array(word_length, word_length + 1))
    )
    searches = _bisect_search_ranges(
        with_lengths.withColumns({"start": F.lit(0), "end": F.col("length")}),
        F.lit(True),
    )
    while True:
        # Exclude the longest word: one that fills a shard alone is not skew and cannot be split.
        group_size = (F.sum("length") - F.max("length")).alias("crowd")
        sizes = (
            searches.filter("end - start > 1")
            .groupBy(_exact_match_hash().alias("part"))
            .agg(group_size)
        )
        skewed_keys = save(sizes.filter(F.col("crowd") > SHARD_LETTERS // 2))
        if not skewed_keys.count:
            return searches
        flagged = build_lookup(skewed_keys, "part").join(
            searches.withColumn("part", _exact_match_hash()),
            "left",
            salt=F.xxhash64("word"),
        )
        searches = save(_bisect_search_ranges(flagged, F.col("crowd").isNotNull())).rows


def _bisect_search_ranges(searches: DataFrame, condition: Column) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    midpoint = F.when(condition, F.shiftright(start + end, 1)).otherwise(end)
    halves = F.struct(start, midpoint.alias("end")), F.struct(
        midpoint.alias("start"), end
    )
    return searches.select("word", "n", "length", F.inline(F.array(*halves))).filter(
        "start < end"
    )


def _exact_match_hash() -> Column:
    """Hash the prefix and suffix around a search range, which all of its matches share."""
    prefix = F.left("word", "start")
    suffix = F.right("word", F.col("length") - F.col("end"))
    return F.xxhash64("length", "start", "end", prefix, suffix)


def _search_shard(searches: pa.Table) -> pa.Table:
    """Run a shard's searches and return each word's neighbour count and most frequent neighbour."""
    word_ids = (
        np.asarray(pc.rank(searches["word"], tiebreaker="dense")).astype(np.int64) - 1
    )
    vocabulary = searches.take(np.unique(word_ids, return_index=True)[1])
    index = FmIndex(vocabulary["word"].to_pylist())
    length, start, end = (
        np.asarray(searches[name]) for name in ("length", "start", "end")
    )

    frequency_order = np.argsort(-np.asarray(vocabulary["n"]), kind="stable")
    ranks = np.argsort(frequency_order)
    vocab_size = len(vocabulary)
    neighbour_counts = np.zeros(vocab_size, np.int64)
    best_rank = np.full(vocab_size, vocab_size)
    for direction, mask in (RIGHT, start > 0), (LEFT, start == 0):
        search_idx = np.flatnonzero(mask & (length == index.lengths[word_ids]))
        for batch in np.array_split(
            search_idx, len(search_idx) // _SEARCH_BATCH_SIZE + 1
        ):
            pairs = index.one_edit_away(
                word_ids[batch], start[batch], end[batch], direction
            )
            for src, dst in pairs, pairs[::-1]:
                neighbour_counts += np.bincount(src, minlength=vocab_size)
                np.minimum.at(best_rank, src, ranks[dst])

    matched_ids = np.flatnonzero(neighbour_counts)
    best_neighbours = vocabulary.take(frequency_order[best_rank[matched_ids]])
    columns = [
        vocabulary["word"].take(matched_ids),
        neighbour_counts[matched_ids],
        best_neighbours["word"],
        best_neighbours["n"],
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])
