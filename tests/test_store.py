import json
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from passagework.joins import KeyedBatch
from passagework.models.calls import IN_PROCESS_POLICY, RATE_LIMITED_POLICY
from passagework.models.embedders import HashingEmbedder
from passagework.operators import store_rows
from passagework.plans import indexing, maintenance
from passagework.schemas import (
    CHUNK_SCHEMA,
    NOTIFICATION_SCHEMA,
    STORE_INSERT_SCHEMA,
    STORE_ROW_SCHEMA,
)
from passagework.session import make_temp_table_name
from passagework.sources.snapshots import Snapshot, SplitSnapshot
from passagework.sources.tables import FolderTable, get_quarantine_table
from passagework.sources.vector_store import ModelMismatchError, VectorStore
from passagework.sources.versions import VersionedFolder
from tests.fakes import TaskFailingEmbedder, CallRecorder, SpyEmbedder
from tests.support import make_df, repeat_word, collect_sorted_tuples, write_files

EARLY = datetime(2025, 3, 9, 2, 30)
LATE = datetime(2025, 3, 9, 3, 10)
STORE_ROWS = [
    ("x_0", "a", 0, "old", [1.0, 0.0]),
    ("x_0", "a", 0, "old", [1.0, 0.0]),
    ("x_1", "a", 1, "old tail", [0.0, 1.0]),
    ("x_0", "b", 0, "broken", None),
]
TEXT_COLUMNS = ("source", "chunk_index", "chunk_text")


@pytest.fixture(params=["folder", "catalog"])
def open_store(request, spark, folder, tmp_path):
    if request.param == "catalog":
        return partial(
            VectorStore.open, spark, f"{tmp_path}/5% 'x", make_temp_table_name("chunks")
        )
    return partial(VectorStore.open, spark, f"{folder}/store")


@pytest.fixture
def store(spark, open_store):
    open_store().table.append(make_df(spark, STORE_ROWS, STORE_ROW_SCHEMA))
    return open_store()


def make_inserts(spark, *rows):
    """Build an inserts DataFrame from (insert ID, run time, source, chunk index, text) tuples."""
    return make_df(
        spark,
        [
            (insert_id, run_time, "id", *rest, [1.0, 1.0])
            for insert_id, run_time, *rest in rows
        ],
        STORE_INSERT_SCHEMA,
    )


def write_chunk_files(folder: str, texts: list[str]) -> str:
    lines = [
        json.dumps({"source": "r", "chunk_index": index, "chunk": text})
        for index, text in enumerate(texts)
    ]
    return write_files(
        f"{folder}/chunks", {"0.jsonl": "\n".join([*lines, lines[0], "stray"])}
    )


def test_append_skips_existing_keys_and_rejects_incomplete_rows(spark, store):
    batch_df = make_inserts(
        spark,
        (1, LATE, "a", 0, "stored already"),
        *[(2, EARLY, "c", 0, "")] * 2,
        (3, LATE, "c", 0, "second of its key"),
        *[(4, LATE, None, 0, None)] * 2,
    )
    assert maintenance.append(store, batch_df) == {
        "appended": 1,
        "skipped": 2,
        "rejected": 1,
    }
    assert maintenance.append(store, batch_df) == {
        "appended": 0,
        "skipped": 3,
        "rejected": 1,
    }
    assert collect_sorted_tuples(store.read(), *TEXT_COLUMNS) == [
        row[1:4] for row in STORE_ROWS
    ] + [("c", 0, "")]
    rejected = collect_sorted_tuples(store.set_aside.read(), "insert_id", "reason")
    assert rejected == [(4, "missing source, chunk_text")]


def test_upsert_ignores_stale_updates_even_after_compaction(spark, store):
    maintenance.upsert(
        store,
        make_inserts(spark, (1, LATE, "a", 0, "new"), (2, EARLY, "a", 0, "stale")),
    )
    assert maintenance.compact(store, width=2) == {"set_aside": 1, "kept": 2}
    late_arriving_df = make_inserts(
        spark, (3, EARLY, "a", 0, "late"), (4, EARLY, "c", 0, "more")
    )
    maintenance.upsert(store, late_arriving_df)
    assert collect_sorted_tuples(store.table.read(), *TEXT_COLUMNS, "insert_id") == [
        ("a", 0, "new", 1),
        ("a", 1, "old tail", None),
        ("c", 0, "more", 4),
    ]


def test_replace_sources_removes_stale_chunks_of_shortened_report(spark, store):
    newer_row = (1, LATE, "a", 0, "new")
    older_row = (2, EARLY, "a", 5, "stale")
    maintenance.replace_sources(store, make_inserts(spark, newer_row, older_row))
    maintenance.replace_sources(store, make_inserts(spark, older_row))
    assert collect_sorted_tuples(store.read(), *TEXT_COLUMNS) == [
        ("a", 0, "new"),
        ("b", 0, "broken"),
    ]


def test_purge_uses_latest_finalize_or_delete_event(spark, store):
    events = [
        (2, "a", "finalize", EARLY),
        (1, "a", "delete", LATE),
        (5, "a", "touch", LATE),
    ]
    events += [(3, "b", "delete", LATE), (4, "b", "finalize", LATE)]
    notifications_df = make_df(
        spark, [(*event, LATE) for event in events], NOTIFICATION_SCHEMA
    )
    assert collect_sorted_tuples(maintenance.purge(store, notifications_df)) == [
        ("a", LATE)
    ]
    assert collect_sorted_tuples(store.read()) == STORE_ROWS[-1:]


def test_failed_merge_preserves_existing_rows(spark, store):
    df = make_df(spark, STORE_ROWS, STORE_ROW_SCHEMA)
    failing_expr = F.when(F.col("source") == "b", F.raise_error("stopped")).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="stopped"):
        store.table.replace(
            KeyedBatch.of(df, ["source"]), df.withColumn("chunk_text", failing_expr)
        )
    assert collect_sorted_tuples(store.read(), *TEXT_COLUMNS) == [
        row[1:4] for row in STORE_ROWS
    ]


def test_catalog_store_is_sql_table_with_store_schema(spark, folder, tmp_path):
    table_name = make_temp_table_name("chunks")
    with pytest.raises(ValueError, match="for a pattern"):
        VectorStore.open(spark, folder, table_name)
    VectorStore.open(spark, str(tmp_path), table_name).table.append(
        make_df(spark, STORE_ROWS, STORE_ROW_SCHEMA)
    )
    assert spark.table(table_name).schema == STORE_ROW_SCHEMA
    assert spark.sql(f"SELECT count(*) FROM {table_name}").first()[0] == len(STORE_ROWS)


def test_store_recovers_latest_rows_and_model_without_catalog_entry(spark, tmp_path):
    store = VectorStore.open(spark, str(tmp_path), make_temp_table_name("chunks"))
    store.bind(HashingEmbedder(2))
    store.table.append(make_df(spark, STORE_ROWS, STORE_ROW_SCHEMA))
    maintenance.compact(store, width=2)
    for table_name in make_temp_table_name("chunks"), None:
        reopened_store = VectorStore.open(spark, str(tmp_path), table_name)
        assert collect_sorted_tuples(
            reopened_store.table.read(), "doc_id", "merged_rows"
        ) == [("a_0", 2), ("a_1", 1)]
        assert reopened_store.embedder() == HashingEmbedder(2)


def test_merge_rewrites_only_files_with_matching_keys(spark, folder):
    table = FolderTable(spark, folder)
    table.append(spark.range(0, 40, numPartitions=4))
    original_df = table.read()
    table.replace(
        KeyedBatch.of(spark.range(12, 15), ["id"]), spark.range(13, 14, numPartitions=1)
    )

    assert len(set(original_df.inputFiles()) & set(table.read().inputFiles())) == 3
    assert collect_sorted_tuples(table.read()) == [
        (n,) for n in range(40) if n not in (12, 14)
    ]
    assert original_df.count() == 40
    (replaced_file,) = set(original_df.inputFiles()) - set(table.read().inputFiles())
    assert [Path(path).name for path in table.versions.unused_paths()] == [
        Path(replaced_file).name
    ]
    table.overwrite(table.read())
    assert len(list(table.versions.unused_paths())) == 2


def test_compaction_range_partitions_files_by_source(spark, folder, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = VectorStore.open(spark, folder)
    rows = [("id", f"report {n % 40:02}", n, "text", [1.0, 0.0]) for n in range(400)]
    store.table.append(make_df(spark, rows, STORE_ROW_SCHEMA, 4))
    maintenance.compact(store, width=2)
    compacted_files = set(store.read().inputFiles())
    maintenance.replace_sources(
        store, make_inserts(spark, (1, LATE, "report 17", 0, "new"))
    )
    assert (
        len(compacted_files) == 8
        and len(compacted_files - set(store.read().inputFiles())) == 1
    )

    store.table.merge_small_files()
    source_files_df = (
        store.table.read().select("source", "_metadata.file_path").distinct()
    )
    assert source_files_df.count() < 40 + 8


def test_compaction_retry_does_not_quarantine_rows_twice(spark, store, monkeypatch):
    def failing_overwrite(rows):
        raise InterruptedError()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.table, "overwrite", failing_overwrite)
        maintenance.compact(store, width=2)
    maintenance.compact(store, width=2)
    assert collect_sorted_tuples(store.set_aside.read(), "chunk_text") == [("broken",)]


def test_current_returns_latest_committed_version(spark, folder):
    writer = VersionedFolder(spark, folder)
    for version_number in range(1, 21):
        writer.commit(writer.current(), [], {})
        assert VersionedFolder(spark, folder).current().number == version_number


def test_conflicting_commit_is_rejected(spark, folder):
    versions = VersionedFolder(spark, folder)
    base_version = versions.current()
    versions.commit(base_version, [], {"writer": 1})
    with pytest.raises(FileExistsError):
        versions.commit(base_version, [], {"writer": 2})
    assert versions.current().properties == {"writer": 1}


def test_doc_ids_collide_only_with_constant_prefix(spark):
    chunks_df = make_df(spark, [("a", 1, 0, 1, "x"), ("b", 1, 0, 1, "x")], CHUNK_SCHEMA)
    assert collect_sorted_tuples(store_rows.from_chunks(chunks_df), "doc_id") == [
        ("a_0",),
        ("b_0",),
    ]
    assert (
        collect_sorted_tuples(store_rows.from_chunks(chunks_df, F.lit("all")), "doc_id")
        == [("all_0",)] * 2
    )


def test_build_store_rerun_embeds_only_failed_chunks(
    spark, open_store, folder, tmp_path
):
    chunks_path = write_chunk_files(
        folder, [repeat_word(20), repeat_word(20, "stuck"), repeat_word(19)]
    )
    policy = replace(RATE_LIMITED_POLICY.without_waiting(2), batch_size=1)
    rate_limited_embedder = SpyEmbedder(
        CallRecorder(tmp_path / "first"), over_quota_on="stuck"
    )
    counts = indexing.build_store(
        spark, chunks_path, open_store(), rate_limited_embedder, policy
    )
    assert counts == {"clean": 3, "embedded": 1, "failed": 1, "uploaded": 1}
    assert collect_sorted_tuples(open_store().set_aside.read(), "doc_id", "reason") == [
        ("r_1", "quota")
    ]
    assert collect_sorted_tuples(
        get_quarantine_table(spark, open_store().folder).read(), "line"
    ) == [("stray",)]

    rerun_embedder = SpyEmbedder(CallRecorder(tmp_path / "second"))
    indexing.build_store(spark, chunks_path, open_store(), rerun_embedder, policy)
    assert rerun_embedder.texts() == [repeat_word(20, "stuck")]
    assert collect_sorted_tuples(open_store().read(), "doc_id") == [("r_0",), ("r_1",)]
    with pytest.raises(ModelMismatchError):
        indexing.build_store(
            spark, chunks_path, open_store(), HashingEmbedder(16), policy
        )


def test_task_failures_do_not_affect_rows_or_counts(spark, folder):
    chunks_path = write_chunk_files(
        folder, [repeat_word(40, letter) for letter in "abcdefghijkl"]
    )
    store = VectorStore.open(spark, folder)
    embedder = TaskFailingEmbedder(8)
    counts = indexing.build_store(
        spark, chunks_path, store, embedder, RATE_LIMITED_POLICY.without_waiting(3)
    )
    assert counts == {"clean": 13, "embedded": 12, "failed": 0, "uploaded": 12}
    assert collect_sorted_tuples(store.read(), "chunk_index") == list(zip(range(12)))
    assert (
        indexing.build_snapshot(spark, chunks_path, f"{folder}/snapshot", embedder)[
            "embedded"
        ]
        == 13
    )
    assert Snapshot(spark, f"{folder}/snapshot").read().count() == 13


def test_resume_build_replaces_invalid_rows_and_is_idempotent(spark, store, tmp_path):
    chunks_df = make_df(
        spark,
        [(source, 1, 0, 20, repeat_word(20, source)) for source in "abc"],
        CHUNK_SCHEMA,
    )
    embedder = SpyEmbedder(CallRecorder(tmp_path / "calls"), width=2)
    assert indexing.resume_build(chunks_df, store, embedder) == {
        "embedded": 2,
        "failed": 0,
    }
    assert indexing.resume_build(chunks_df, store, embedder) == {
        "embedded": 0,
        "failed": 0,
    }
    assert embedder.texts() == [repeat_word(20, "b"), repeat_word(20, "c")]
    reasons = collect_sorted_tuples(store.table.read(), "source", "reason")
    assert reasons == [("a", None)] * 3 + [("b", "unusable"), ("c", "absent")]


def test_reembed_resumes_and_blocks_serving_until_complete(
    spark, folder, tmp_path, monkeypatch
):
    rows = [("id", "r", n % 9, f"text{n}", None) for n in range(12)] + [
        ("id", "r", 0, " ", None)
    ]
    source_df = make_df(spark, rows, STORE_ROW_SCHEMA)
    target_store = VectorStore.open(spark, folder)
    embedder = SpyEmbedder(CallRecorder(tmp_path / "calls"))
    policy = replace(IN_PROCESS_POLICY, rows_per_commit=4)

    def append_then_fail(rows):
        FolderTable.append(target_store.table, rows)
        raise InterruptedError()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target_store.table, "append", append_then_fail)
        indexing.reembed(source_df, target_store, embedder, policy)
    assert 0 < target_store.read().count() < 12
    with pytest.raises(RuntimeError, match="still being filled"):
        target_store.read_for(embedder)

    indexing.reembed(source_df, target_store, embedder, policy)
    assert embedder.texts() == sorted(row[3] for row in rows[:12])
    assert (
        target_store.read_for(embedder).count() == 12
        and target_store.set_aside.read().count() == 1
    )
    with pytest.raises(ModelMismatchError):
        target_store.read_for(HashingEmbedder(768))


def test_build_snapshot_overwrites_rows_and_persists_model(spark, folder):
    chunks_path = write_chunk_files(folder, [repeat_word(40), repeat_word(39)])
    snapshot_path = f"{folder}/snapshot"
    indexing.build_snapshot(spark, chunks_path, snapshot_path, HashingEmbedder(4))
    counts = indexing.build_snapshot(
        spark, chunks_path, snapshot_path, HashingEmbedder(8)
    )
    assert counts == {"embedded": 2, "width": 8}
    snapshot = Snapshot(spark, snapshot_path)
    (vector,) = HashingEmbedder(8)([repeat_word(40)]).tolist()
    assert collect_sorted_tuples(snapshot.read(), "embedding") == [(vector,)] * 2
    assert snapshot.embedder() == HashingEmbedder(8)
    with pytest.raises(ModelMismatchError):
        snapshot.embedder(HashingEmbedder(4))
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, f"{folder}/elsewhere").read()


def test_split_snapshot_rejects_misaligned_vectors(spark, folder):
    snapshot = SplitSnapshot(spark, folder)
    maintenance.export_snapshot(
        make_df(spark, STORE_ROWS[::-1], STORE_ROW_SCHEMA), snapshot, width=2
    )
    assert collect_sorted_tuples(snapshot.read()) == [
        (n, *row) for n, row in enumerate(STORE_ROWS[:3])
    ]

    (vectors_path,) = Path(folder).glob("data/*/vectors")
    pq.write_table(
        pq.read_table(vectors_path).slice(0, 1), vectors_path / "stray.parquet"
    )
    with pytest.raises(ValueError, match="do not line up"):
        snapshot.read()
