"""Streaming tests that stop each query after every input and replay its last micro-batch to simulate a crash."""

import json
import os
from datetime import datetime, timedelta

import pytest
from passagework.schemas import (
    LOG_RECORD_SCHEMA,
    NOTIFICATION_SCHEMA,
    REQUEST_SCHEMA,
    STORE_INSERT_SCHEMA,
    STORE_ROW_SCHEMA,
)
from passagework.sources.files import Folder
from passagework.sources.tables import FolderTable
from passagework.streaming import batches, monitoring
from tests.support import make_df, collect_sorted_tuples, write_files


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight on a DST transition date.

    Minutes 120 to 180 fall in the DST gap of the session time zone.
    """
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def make_log_record(
    log_id,
    logged_minute,
    *,
    loaded_minute=None,
    request_id=None,
    score=0.5,
    answer="ok",
):
    hits = [(1, "r", 0, score, "")]
    return (
        log_id,
        at(logged_minute),
        at(loaded_minute or logged_minute),
        request_id,
        "q",
        hits,
        answer,
    )


class FakeTopic:
    def __init__(self, spark, path, schema):
        path.mkdir()
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def send(self, *rows) -> None:
        make_df(self._spark, rows, self._schema, 1).write.mode("append").parquet(
            self._path
        )


@pytest.fixture
def topic(spark, tmp_path):
    return lambda schema: FakeTopic(spark, tmp_path / schema.names[0], schema)


def test_stream_compacts_small_files(spark, folder, tmp_path):
    config = batches.Schedule(str(tmp_path / "checkpoint"), tidy_every=2)
    for minute in range(2):
        line = json.dumps({"timestamp": at(minute).isoformat()})
        logs_path = write_files(f"{folder}/in", {f"{minute}.jsonl": line})
        monitoring.load_arriving_log_files(
            spark, logs_path, folder, config
        ).awaitTermination()
    loaded_df = FolderTable(spark, folder).read()
    assert (
        collect_sorted_tuples(loaded_df, "logged_at") == [(at(0),), (at(1),)]
        and len(loaded_df.inputFiles()) == 1
    )
