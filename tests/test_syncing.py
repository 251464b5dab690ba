"""Tests for incremental folder-to-store sync, including the file reads and model calls it makes."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from passagework.models.calls import CallPolicy
from passagework.models.embedders import HashingEmbedder
from passagework.operators.chunking import Chunking
from passagework.plans.syncing import (
    FolderSync,
    DeleteThresholdExceeded,
    open_sync_ledger,
)
from passagework.sources.files import Folder
from passagework.sources.vector_store import VectorStore
from tests.fakes import FaultyStorage, CallRecorder, SpyEmbedder
from tests.support import repeat_word, collect_sorted_tuples, write_files

MODEL = HashingEmbedder(8)


def write_report_files(folder: str, reports: dict[str, str]) -> str:
    """Write report files, repeating each given word to fill one chunk."""
    texts = (
        " ".join(repeat_word(100, word) for word in words.split())
        for words in reports.values()
    )
    return write_files(folder, dict(zip(reports, texts)))


def assert_store_matches(sync: FolderSync, reports: dict[str, str]) -> None:
    assert collect_sorted_tuples(sync.store.read().drop("doc_id")) == sorted(
        (
            path,
            chunk_index,
            repeat_word(100, word),
            list(MODEL([repeat_word(100, word)])[0]),
        )
        for path, words in reports.items()
        for chunk_index, word in enumerate(words.split())
    )


@pytest.fixture
def sync(spark, tmp_path) -> FolderSync:
    return FolderSync(VectorStore.open(spark, f"{tmp_path}/store"), MODEL)


def test_sync_reads_only_changed_files_and_embeds_only_new_texts(
    spark, sync, folder, tmp_path
):
    unchanged_reports = {"same.txt": "loan", "touched.txt": "bond", "empty.txt": ""}
    sync.run(
        spark,
        write_report_files(
            folder,
            unchanged_reports | {"cut.txt": "a b c", "old.txt": "d", "gone.txt": "e"},
        ),
    )
    os.utime(f"{folder}/touched.txt", (1, 1))
    Path(folder, "gone.txt").unlink()
    Path(folder, "old.txt").rename(f"{folder}/moved.txt")
    changed_reports = {"cut.txt": "b x", "new/one.txt": "x y"}
    write_report_files(folder, changed_reports)

    open_calls = CallRecorder(tmp_path / "opened")
    embedder = SpyEmbedder(CallRecorder(tmp_path / "calls"))
    spy_folder = Folder(f"file:{folder}", FaultyStorage(open_calls))
    result = replace(sync, embedder=embedder, instalment_bytes=500).run(
        spark, spy_folder
    )
    assert_store_matches(sync, unchanged_reports | changed_reports | {"moved.txt": "d"})
    assert dict(collect_sorted_tuples(result.changes)) == dict.fromkeys(
        unchanged_reports, "unchanged"
    ) | {
        "cut.txt": "revised",
        "gone.txt": "deleted",
        "old.txt": "deleted",
        "moved.txt": "new",
        "new/one.txt": "new",
    }
    assert set(embedder.texts()) == {repeat_word(100, "x"), repeat_word(100, "y")}
    assert set(open_calls.entries()) == {
        "touched.txt",
        "cut.txt",
        "moved.txt",
        "one.txt",
    }

    state_before_rerun = len(open_calls.entries()), sync.store.table.versions.current()
    assert sync.run(spark, spy_folder).counts["unchanged"] == 6
    assert (
        len(open_calls.entries()),
        sync.store.table.versions.current(),
    ) == state_before_rerun


def test_unreadable_files_are_not_treated_as_deleted(spark, sync, folder, tmp_path):
    reports = {"x/faulty/deep/a.txt": "a", "faulty.txt": "b", "c.txt": "c"}
    sync.run(spark, write_report_files(folder, reports))
    write_report_files(folder, {"faulty.txt": "revised"})
    faulty_folder = Folder(
        f"file:{folder}", FaultyStorage(CallRecorder(tmp_path / "opened"), "/faulty")
    )
    counts = sync.run(spark, faulty_folder).counts
    assert (counts["deleted"], counts["unreadable"]) == (0, 3)
    with pytest.raises(DeleteThresholdExceeded, match="3 of 3"):
        sync.run(spark, write_report_files(f"{tmp_path}/other", {"d.txt": "d"}))
    assert_store_matches(sync, reports)


def test_interrupted_sync_recovers_even_if_folder_is_reverted(
    spark, sync, folder, monkeypatch
):
    sync.run(spark, write_report_files(f"{folder}/1", {"a.txt": "a"}))
    original_replace = sync.store.table.replace

    def replace_then_fail(*args):
        original_replace(*args)
        raise OSError("a made-up storage fault")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(sync.store.table, "replace", replace_then_fail)
        sync.run(spark, write_report_files(f"{folder}/2", {"a.txt": "x", "b.txt": "y"}))
    sync.run(spark, f"{folder}/1")
    assert_store_matches(sync, {"a.txt": "a"})


def test_sync_retries_failed_chunks_and_rechunks_on_reread(
    spark, sync, folder, tmp_path
):
    embedder = SpyEmbedder(CallRecorder(tmp_path / "calls"), over_quota_on="b")
    rate_limited_sync = replace(
        sync, embedder=embedder, policy=CallPolicy(batch_size=1)
    )
    assert (
        rate_limited_sync.run(
            spark, write_report_files(folder, {"a.txt": "a b"})
        ).counts["failed"]
        == 1
    )
    assert collect_sorted_tuples(
        open_sync_ledger(spark, sync.store.folder).read(), "error"
    ) == [("quota",)]
    assert sync.run(spark, folder).counts["embedded"] == 1
    assert_store_matches(sync, {"a.txt": "a b"})

    counts = (
        replace(sync, chunking=Chunking(50, 25)).run(spark, folder, reread=True).counts
    )
    assert (counts["chunks"], counts["embedded"], sync.store.read().count()) == (
        4,
        2,
        4,
    )
