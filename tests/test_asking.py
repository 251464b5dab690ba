import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from passagework.functions import prompts
from passagework.plans.log_loading import load_log_files
from passagework.schemas import QUESTION_SCHEMA, REQUEST_SCHEMA, STORE_ROW_SCHEMA
from passagework.sources.tables import FolderTable, get_quarantine_table
from tests.support import make_df, collect_sorted_tuples, write_files

# The questions and answers in this module are synthetic test data.
QUESTIONS = [(1, "100%s of {x}?", [1.0, 0.0]), (2, None, None), (3, "hard", [0.0, 1.0])]
STORE_ROWS = [
    ("id", "r", 0, "alpha", [1.0, 0.0]),
    ("id", "r", 1, "😀" * 201, [2.0, 0.0]),
    ("id", "r", 3, "gamma", [3.0, 4.0]),
    ("id", "r", 7, "epsilon", [-1.0, 0.0]),
]
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 123)


def test_score_formatting_matches_python(spark):
    rounding_ties = ((np.arange(-10_000, 10_000) + 0.5) / 1e4).tolist()
    large_values = [
        2.0**60,
        -1e23,
        1.7976931348623157e308,
        2.0**40 + 0.03125,
        -9999999999.99999,
        1e15 / 3,
    ]
    values = [
        *rounding_ties,
        *large_values,
        0.03125,
        -0.0,
        -1e-9,
        12345.5,
        None,
        float("nan"),
        float("-inf"),
    ]
    formatted_df = make_df(spark, zip(values), "x double").select(
        prompts.format_four_decimals(F.col("x"))
    )
    assert [row[0] for row in formatted_df.collect()] == [
        f"{x:.4f}" for x in values[:-3]
    ] + ["nan"] * 3


def test_loads_both_log_field_spellings_and_quarantines_invalid_timestamps(
    spark, folder
):
    timestamp = DST_GAP_TIME.isoformat()
    legacy_chunks = [{"rank": 1, "chunk_index": 4, "score": 1, "chunk": "é"}, 7]
    wrong_type_chunks = [
        {"rank": 2**31, "source": 5, "chunk_index": 1.0, "score": np.nan, "chunk": "m"}
    ]
    records = [
        {
            "timestamp": timestamp,
            "question": "old",
            "retrieved_chunks": "[]",
            "retrived_chunks": legacy_chunks,
        },
        {
            "timestamp": timestamp,
            "question": "empty",
            "retrieved_chunks": [],
            "retrived_chunks": legacy_chunks,
        },
        {"timestamp": timestamp, "question": 5, "retrieved_chunks": wrong_type_chunks},
    ]
    invalid_timestamps = [
        None,
        "2025-02-30T00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09T24:00:00",
    ]
    invalid_timestamps += [timestamp + suffix for suffix in ("Z", "0", "\n")]
    lines = map(
        json.dumps, records + [{"timestamp": value} for value in invalid_timestamps]
    )
    load_log_files(
        spark, write_files(f"{folder}/log", {"0.jsonl": "\n".join(lines)}), folder
    )

    assert (
        collect_sorted_tuples(get_quarantine_table(spark, folder).read(), "reason")
        == [("bad_timestamp",)] * 7
    )
    assert collect_sorted_tuples(FolderTable(spark, folder).read().drop("answer")) == [
        (DST_GAP_TIME, None, None, None, None, None, "m"),
        (DST_GAP_TIME, "empty", None, None, None, None, None),
        (DST_GAP_TIME, "old", None, None, None, None, None),
        (DST_GAP_TIME, "old", 1, None, 4, 1.0, "é"),
    ]
