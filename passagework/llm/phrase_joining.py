"""Merges mined collocations in the texts, so that downstream steps treat each as a single token.

The ranked phrases are broadcast in size-bounded slices, so no text is shuffled. Each slice appends
its phrase matches to every row. Overlaps are resolved after all matches are collected, so the
result does not depend on how the phrases are sliced.
"""

import re
from collections import defaultdict
from itertools import compress, count

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import materialize
from passagework.functions.text import lower_ascii
from passagework.llm.collocations import BREAKS, UNKNOWN_LANGUAGE
from passagework.llm.corpus import column, save, unused_column_name, expand_struct
from passagework.session import limit_batch_bytes, ship_package

# Target size of each broadcast slice, about 100,000 phrases.
SLICE_BYTES = 6 << 20

# Each break character is its own token. No phrase contains one, so a match cannot span a break.
_TOKEN_PATTERN = re.compile(f"([^ \t{BREAKS.decode()}]+|[{BREAKS.decode()}])")
_JOINED_TYPE = pa.struct(
    {"text": pa.string(), "phrases": pa.int64(), "words": pa.int64()}
)


def join_collocations(
    docs: DataFrame,
    phrases: DataFrame,
    joiner: str = "_",
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Join the words of each matching ``phrase`` for the text's ``lang`` with ``joiner``.

    ``phrases`` is the output of ``top_collocations``, and matching uses the same tokenization.
    Overlapping matches are resolved by best ``rank``, then earliest start, then shortest length.
    ``n_phrases`` and ``n_joined_words`` count the joined phrases and words. The rest of the text
    is unchanged.

    Null texts stay null, a null language is treated as ``und``, and texts are never truncated.
    All rows are returned, including duplicates, and empty input gives empty output. Output columns
    overwrite input columns of the same name, and all other columns pass through.
    """
    ship_package(docs.sparkSession)
    limit_batch_bytes(docs.sparkSession)
    saved_phrases = save(phrases.select("lang", "phrase", "rank").dropna())
    num_slices = -(-saved_phrases.bytes // SLICE_BYTES)
    temp_column = unused_column_name(docs, "places")
    text = F.make_valid_utf8(column(text_column))
    lang = F.coalesce(column(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    df = docs.withColumn(temp_column, F.array().cast("array<long>"))
    for slice_id in range(num_slices):
        slice_df = saved_phrases.rows.filter(
            F.pmod(F.xxhash64("lang", "phrase"), num_slices) == slice_id
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _index_phrases_by_language(slice_df.toArrow())
        )
        matches = F.concat(
            temp_column, _places(lang, lower_ascii(text), broadcast_index)
        )
        df = (materialize(df) if slice_id else df).withColumn(temp_column, matches)

    def join_batch(texts: pa.Array, matches: pa.Array) -> pa.Array:
        pairs = zip(texts, matches)
        return pa.array(
            [
                _join_phrases(text.as_py(), spans.values, joiner)
                for text, spans in pairs
            ],
            _JOINED_TYPE,
        )

    joined = F.arrow_udf(join_batch, "text string, phrases long, words long")(
        text, temp_column
    )
    output_columns = text_column, "n_phrases", "n_joined_words"
    fields = (
        F.col(temp_column)[field].alias(alias)
        for field, alias in zip(_JOINED_TYPE.names, output_columns)
    )
    return expand_struct(df.withColumn(temp_column, joined), F.struct(*fields)).drop(
        temp_column
    )


def _index_phrases_by_language(
    phrases: pa.Table,
) -> dict[str, dict[int, dict[tuple, int]]]:
    """Map each n-gram to its best rank, grouped by language and n-gram length."""
    ranks = defaultdict(dict)
    for row in phrases.sort_by("rank").to_pylist():
        words = tuple(row["phrase"].split(" "))
        ranks[row["lang"]].setdefault(len(words), {}).setdefault(words, row["rank"])
    return dict(ranks)


def _places(lang: Column, lowercase_text: Column, shared: Broadcast) -> Column:
    """Return the phrase matches as a flat array of (rank, start token index, length) triples."""

    def match_text(lang: pa.Scalar, text: pa.Scalar) -> list[int]:
        tokens = _TOKEN_PATTERN.findall(text.as_py() or "")
        matches = []
        for length, ranks in shared.value.get(lang.as_py(), {}).items():
            ngrams = zip(*(tokens[offset:] for offset in range(length)))
            for start in compress(count(), map(ranks.__contains__, ngrams)):
                matches += ranks[tuple(tokens[start : start + length])], start, length
        return matches

    def match_batch(langs: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(map(match_text, langs, texts), pa.list_(pa.int64()))

    return F.arrow_udf(match_batch, "array<long>")(lang, lowercase_text)


def _join_phrases(
    text: str | None, matches: pa.Array, joiner: str
) -> tuple[str | None, int, int]:
    if not len(matches):
        return text, 0, 0
    # Separators and tokens alternate, so the separator before token i is at index 2 * i.
    parts, num_phrases = _TOKEN_PATTERN.split(text), 0
    is_joined = bytearray(len(parts) // 2)
    for _, start, length in sorted(matches.to_numpy().reshape(-1, 3).tolist()):
        end = start + length
        if not any(is_joined[start:end]):
            is_joined[start:end] = b"\1" * length
            parts[2 * start + 2 : 2 * end : 2] = [joiner] * (length - 1)
            num_phrases += 1
    return "".join(parts), num_phrases, is_joined.count(1)
