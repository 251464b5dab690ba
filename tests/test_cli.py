import pytest

from passagework.cli import main
from passagework.sources.tables import FolderTable
from tests.support import repeat_word, collect_sorted_tuples, write_files


@pytest.fixture
def reports(spark, folder):
    return write_files(
        f"{folder}/in",
        {"a.txt": f"{repeat_word(100, 'loan')} {repeat_word(60, 'bond')}"},
    )


def test_end_to_end_prints_answers_and_quality_metrics(spark, reports, folder, capsys):
    chunks_dir, snapshot_dir, store_dir, log_dir, hits_dir = (
        f"{folder}/{name}" for name in "abcde"
    )
    main(["ingest", reports, chunks_dir, "--format", "txt"])
    main(["snapshot", chunks_dir, snapshot_dir])
    main(["ask", "--snapshot", snapshot_dir, "--question", "bond", "--log", log_dir])
    assert "Rank 1 — Score: 1.0000 — Chunk 1" in capsys.readouterr().out

    main(["index", chunks_dir, store_dir])
    main(
        ["ask", "--store", store_dir, "--question", "loan", "-k", "1", "--log", log_dir]
    )
    assert "Rank 1 — Distance: 0.0000 — Chunk 0\n\nAnswer:" in capsys.readouterr().out

    main(["load-log", log_dir, hits_dir])
    assert FolderTable(spark, hits_dir).read().count() == 3
    main(["quality", log_dir])
    assert "mean_top_score" in capsys.readouterr().out


def test_watch_and_profile_commands(reports, folder, tmp_path, capsys):
    main(
        [
            "watch",
            reports,
            f"{folder}/store",
            str(tmp_path / "checkpoint"),
            "--format",
            "txt",
        ]
    )
    main(["profile", f"{folder}/store"])
    assert "|768  |2 " in capsys.readouterr().out


def test_find_prints_passages_matching_keywords(reports, folder, capsys):
    chunks_dir, store_dir, index_dir = (f"{folder}/{name}" for name in "abc")
    main(["ingest", reports, chunks_dir, "--format", "txt"])
    main(["index", chunks_dir, store_dir])
    main(["keywords", store_dir, index_dir, "--merge"])
    main(["find", index_dir, "Bond", "yields"])
    output = capsys.readouterr().out
    assert "bond bond" in output and "loan" not in output


def test_sync_tune_and_ask_with_report_filter(spark, reports, folder, tmp_path, capsys):
    store_dir = f"{folder}/store"
    index_dir = f"{folder}/index"
    table_dir = f"{tmp_path}/table"
    spark.sql(
        "SELECT 7L AS query_id, 'bond' AS question, 'b.txt' AS source"
    ).write.parquet(table_dir)
    write_files(
        reports,
        {"b.txt": f"{repeat_word(100, 'yield')} bond {repeat_word(60, 'rate')}"},
    )
    main(["sync", reports, store_dir, "--format", "txt"])
    main(["cells", store_dir, index_dir])
    main(["tune", store_dir, index_dir, table_dir])
    assert "recall_floor" in capsys.readouterr().out
    options = (
        "--index",
        index_dir,
        "--reports",
        table_dir,
        "-k",
        "1",
        "--neighbours",
        "1",
    )
    main(["ask", "--store", store_dir, "--question", "bond", *options])
    assert "yield bond rate" in capsys.readouterr().out
