"""Tests for the file discovery streaming source, via its reader API and a standard file sink."""

import os
from collections import Counter
from pathlib import Path

import pytest

from passagework.sources import discovery
from passagework.sources.discovery import FolderReader, Sharding, watch_folder
from passagework.sources.files import Folder, PathFilter
from tests.fakes import FaultyStorage, CallRecorder
from tests.support import collect_sorted_tuples, write_files


@pytest.fixture
def reader(folder, tmp_path) -> FolderReader:
    os.mkdir(folder)
    watched_folder = Folder(f"file:{folder}")
    return FolderReader(
        watched_folder, PathFilter(["*.txt"]), f"file:{tmp_path}/log", Sharding(4)
    )


def list_paths_by_shard(reader: FolderReader, offset: int) -> list[list[str]]:
    shards = map(
        reader.read, reader.partitions({"listing": offset - 1}, {"listing": offset})
    )
    return [
        [path for batch in shard for path in batch["path"].to_pylist()]
        for shard in shards
    ]


def listed(reader: FolderReader, offset: int) -> list[str]:
    return sorted(
        path for shard in list_paths_by_shard(reader, offset) for path in shard
    )


def test_offset_replay_is_deterministic_including_empty_batches(reader, folder):
    write_files(folder, {"a.txt": "a", "other.pdf": "b"})
    assert listed(reader, 1) == ["a.txt"]
    write_files(folder, {f"_{n}.txt": "" for n in range(9)})
    assert listed(reader, 1) == ["a.txt"] and len(listed(reader, 2)) == 9
    assert listed(reader, 3) == []
    write_files(folder, {"late.txt": ""})
    assert (listed(reader, 3), listed(reader, 4)) == ([], ["late.txt"])


def test_old_moved_modified_and_recreated_files_are_emitted_once(
    reader, folder, tmp_path
):
    write_files(folder, {"a.txt": "a", "b.txt": "b"})
    listed(reader, 1)
    archive = write_files(f"{tmp_path}/archive", {"x/y/z/old.txt": "old"})
    os.utime(f"{archive}/x/y/z/old.txt", (1e9, 1e9))
    os.rename(archive, f"{folder}/archive")
    os.rename(f"{folder}/b.txt", f"{folder}/b.away")
    assert listed(reader, 2) == ["archive/x/y/z/old.txt"]
    write_files(folder, {"a.txt": "longer", "b.txt": "back"})
    assert listed(reader, 3) == []


def test_idle_trigger_skips_log_scan_and_file_metadata_lookups(
    reader, folder, monkeypatch
):
    write_files(folder, {f"{n % 3}/{n}.txt": "" for n in range(50)})
    assert len(listed(reader, 1)) == 50
    monkeypatch.delattr(discovery._ShardLog, "batches")
    monkeypatch.delattr(Folder, "described")
    assert listed(reader, 2) == []


def test_flat_and_nested_folders_are_sharded_across_tasks(reader, folder, monkeypatch):
    write_files(
        folder,
        {f"{prefix}{n}.txt": "" for n in range(200) for prefix in ("", f"y/{n % 40}/")},
    )
    assert all(50 < len(paths) < 150 for paths in list_paths_by_shard(reader, 1))
    list_calls = Counter()
    original_entries = Folder.entries
    monkeypatch.setattr(
        Folder,
        "entries",
        lambda self, prefix: list_calls.update([prefix])
        or original_entries(self, prefix),
    )
    listed(reader, 2)
    assert list_calls == {"": 4, "y/": 4} | {f"y/{n}/": 1 for n in range(40)}


def test_log_compaction_preserves_all_paths(reader, folder, monkeypatch):
    monkeypatch.setattr(discovery, "MAX_LOG_FILES", 2)
    for offset in range(1, 40):
        write_files(folder, {f"{offset}.txt": ""})
        assert listed(reader, offset) == [f"{offset}.txt"]
    assert len(discovery._ShardLog(f"{reader.log_folder}/0").head().files) <= 3


def test_folder_listing_failure_is_reported_and_retried(reader, folder, tmp_path):
    write_files(folder, {"a.txt": "", "broken/b.txt": ""})
    faulty_folder = Folder(
        f"file:{folder}", FaultyStorage(CallRecorder(tmp_path / "opened"), "broken")
    )
    faulty_reader = FolderReader(
        faulty_folder, reader.names, reader.log_folder, reader.sharding
    )
    assert (listed(faulty_reader, 1), listed(faulty_reader, 2)) == (
        ["a.txt", "broken/"],
        [],
    )
    assert listed(reader, 3) == ["broken/b.txt"]


def test_task_failure_before_log_head_commit_loses_no_files(
    reader, folder, monkeypatch
):
    write_files(folder, {f"{n}.txt": "" for n in range(20)})
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(discovery._ShardLog, "advance")
        listed(reader, 1)
    assert len(listed(reader, 1)) == 20


def test_file_sink_receives_each_file_once_and_restart_keeps_initial_sharding(
    spark, tmp_path
):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for num_shards, name in (2, "a.txt"), (5, "b/c.txt"):
        watched_folder = Folder.at(spark, write_files(str(landing_dir), {name: name}))
        files_df = watch_folder(
            spark, watched_folder, PathFilter(), f"{tmp_path}/log", Sharding(num_shards)
        )
        writer = files_df.writeStream.trigger(availableNow=True)
        writer.start(
            output_dir, checkpointLocation=f"{tmp_path}/progress"
        ).awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(output_dir)) == [
        ("a.txt", 5, None),
        ("b/c.txt", 7, None),
    ]
    assert len(list(Path(tmp_path, "log").glob("*/head.json"))) == 2
