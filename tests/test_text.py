import re
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passagework.functions import text as T
from passagework.operators import chunking, quality
from passagework.schemas import DOCUMENT_SCHEMA
from tests.support import make_df, get_physical_plan, repeat_word, collect_sorted_tuples

CLEANING_CASES = {
    "a 71-rpA b": "a b",
    "2024-25 COVID-19 1-Jan": "2024-25 COVID-19 1-Jan",
    "10-year bond": "r bond",
    "91-day T-bill": "T-bill",
    "2024-April": "20il",
    "1212-abc-def": "12-def",
    "٧١-rpA z": "z",
    "x\xa0y\x1fz": "x y z",
    " a  b   c    d \n \n e ": "a b c d e",
    "$1 \\ \u200b": "$1 \\ \u200b",
    "71-rpA": "",
    "": "",
    None: None,
}

# Expected reject reason for each chunk under the local, cloud and no_digits profiles.
QUALITY_GATE_CASES = {
    repeat_word(19): ("min_words", "min_words", "min_words"),
    repeat_word(20): ("min_words", None, "min_words"),
    repeat_word(39): ("min_words", None, "min_words"),
    repeat_word(40): (None, None, None),
    repeat_word(39, "abc1") + " abcd1": (None, None, "digit_ratio"),
    repeat_word(40, "abc1"): ("digit_ratio",) * 3,
    repeat_word(39) + " 7": (None, None, "digit_ratio"),
    repeat_word(40, "a²"): ("digit_ratio",) * 3,
    repeat_word(40, "a½"): (None, None, None),
    f"{repeat_word(12, 'abc-de')} {repeat_word(28)}": (None, None, None),
    f"{repeat_word(13, '😀😀😀-😀😀')} {repeat_word(27)}": ("hyphen_ratio",) * 3,
    repeat_word(40, "abc-def"): (None, None, None),
    repeat_word(40, "a–b"): (None, None, None),
    "": ("empty",) * 3,
    " \u3000": ("empty",) * 3,
    None: ("empty",) * 3,
}


def evaluate(spark, texts, expression) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(expression).toArrow()[0].to_pylist()


def test_character_classes_match_python_across_unicode(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    batches = [
        characters[start : start + 64] for start in range(0, len(characters), 64)
    ]
    delimited_texts = ["x".join(batch) for batch in batches]
    date_code_texts = ["".join(f"{c}{c}-abc" for c in batch) for batch in batches]

    assert evaluate(spark, delimited_texts, T.words("text")) == [
        text.split() for text in delimited_texts
    ]
    expected_digit_counts = [sum(map(str.isdigit, batch)) for batch in batches]
    assert (
        evaluate(spark, delimited_texts, T.digit_count("text")) == expected_digit_counts
    )
    expected_stripped = [
        "".join(f"{c}{c}-abc" for c in batch if not c.isdecimal()) for batch in batches
    ]
    assert (
        evaluate(spark, date_code_texts, T.strip_date_codes("text"))
        == expected_stripped
    )


def test_clean_text(spark):
    assert evaluate(spark, list(CLEANING_CASES), T.clean_text("text")) == list(
        CLEANING_CASES.values()
    )


def test_clean_text_with_custom_date_patterns(spark):
    texts = ["10-year (71-rpA) 171-rpA 32-raMs Apr-17"]
    whole_code_expr = T.clean_text("text", T.WHOLE_DATE_CODE)
    assert evaluate(spark, texts, whole_code_expr) == [
        "10-year () 171-rpA 32-raMs Apr-17"
    ]
    month_first_expr = T.clean_text("text", r"Apr-\d\d")
    assert evaluate(spark, texts, month_first_expr) == [
        "10-year (71-rpA) 171-rpA 32-raMs"
    ]


def test_chunk_lengths_and_short_trailing_chunks(spark):
    expected_lengths = {
        0: [],
        1: [1],
        50: [50],
        51: [51],
        100: [100],
        151: [100, 51],
        250: [100, 100, 50],
    }
    documents = [
        (str(word_count), repeat_word(word_count), None)
        for word_count in expected_lengths
    ] + [("null", None, 1)]
    chunks_df = chunking.cut(make_df(spark, documents, DOCUMENT_SCHEMA))
    assert collect_sorted_tuples(
        chunks_df, "source", "chunk_index", "chunk_length", "kept"
    ) == sorted(
        (str(word_count), index, length, length > 50)
        for word_count, chunk_lengths in expected_lengths.items()
        for index, length in enumerate(chunk_lengths)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab1-😀  \n\xa0\x00", max_size=40), min_size=30), st.integers(1, 4)
)
def test_chunking_preserves_all_words_in_order(spark, texts, size):
    chunked_texts = evaluate(
        spark, texts, T.split_into_word_chunks(T.normalize_whitespace("text"), size)
    )
    for text, chunks in zip(texts, chunked_texts):
        assert " ".join(chunks) == " ".join(text.split())
        assert all(len(chunk.split(" ")) == size for chunk in chunks[:-1])


def test_very_long_texts_and_words_are_not_truncated(spark):
    documents = [("many", "é\n" * 1_000_000, 1), ("long", "éa" * 1_000_000, 1)]
    chunks_df = chunking.cut(
        make_df(spark, documents, DOCUMENT_SCHEMA), chunking.Chunking(size=50_000)
    )
    totals_df = (
        quality.assess_quality(chunks_df)
        .groupBy("source")
        .agg(F.sum("word_count"), F.max("char_count"))
    )
    assert collect_sorted_tuples(totals_df) == [
        ("long", 1, 2_000_000),
        ("many", 1_000_000, 99_999),
    ]


def test_zero_chunk_size_is_rejected(spark):
    with pytest.raises(ValueError, match="at least one word"):
        T.split_into_word_chunks("text", 0)


@pytest.mark.parametrize(
    "column, gate", list(enumerate(quality.GATE_PROFILES.values()))
)
def test_quality_gate_threshold_boundaries(spark, column, gate):
    chunks_df = make_df(spark, [(text,) for text in QUALITY_GATE_CASES], "chunk string")
    reasons = dict(
        quality.assess_quality(chunks_df, gate)
        .select("chunk", "reject_reason")
        .collect()
    )
    assert reasons == {
        text: expected_reasons[column]
        for text, expected_reasons in QUALITY_GATE_CASES.items()
    }


def test_chunking_and_quality_gate_split_once_without_shuffles_or_python_udfs(spark):
    documents_df = make_df(spark, [("a", "text", 1)], DOCUMENT_SCHEMA)
    plan = get_physical_plan(quality.clean_chunks(chunking.long_chunks(documents_df)))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(") == 1
