import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from passagework.models import simple_pdf
from passagework.models.extractors import make_pdf_extractor, make_python_extractor
from passagework.operators.chunking import chunk_pages
from passagework.operators.extraction import assemble_documents, extract, split_pages
from passagework.plans import ingest
from passagework.plans.ingest import (
    ingest_folder,
    ingest_paths,
    build_manifest,
    retry_unreadable,
)
from passagework.schemas import CHUNK_SCHEMA
from passagework.sources import files
from passagework.sources.chunk_files import read_chunks, validate_chunks, write_chunks
from passagework.sources.tables import get_quarantine_table
from tests.fakes import FaultyStorage, CallRecorder
from tests.support import (
    make_df,
    repeat_word,
    read_sample_rows,
    collect_sorted_tuples,
    write_files,
)

# The corrupt files are synthetic test data.
REPORTS = {
    "a b/year=1/x%20+[1].txt": f"{repeat_word(60)}\f\f71-rpA {repeat_word(91)}",
    "copy/é.txt": f"\ufeff{repeat_word(51)}",
    "short.txt": repeat_word(50),
    "deep/er/no +%20bytes.txt": b"",
    "cut.txt": repeat_word(60).encode() + b"\xc3",
    "wide.txt": repeat_word(60).encode("utf-16"),
    "upper.TXT": repeat_word(60),
    "draft.txt.tmp": repeat_word(60),
}


def pdf(*pages: bytes, deflate: bool = False, font: bytes = b"/Type1") -> bytes:
    """Build a PDF whose page objects are stored in reverse reading order."""
    object_ids = [100 - 2 * i for i in range(len(pages))]
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] >>"
        % b" ".join(b"%d 0 R" % n for n in object_ids),
        3: b"<< /Type /Font /Subtype %s >>" % font,
    }
    for object_id, page in zip(object_ids, pages):
        filter_entry, data = (
            (b"/Filter /FlateDecode", zlib.compress(page)) if deflate else (b"", page)
        )
        objects[object_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            object_id + 1
        )
        objects[object_id + 1] = b"<< %s >>\nstream\n%s\nendstream" % (
            filter_entry,
            data,
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in sorted(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def read_bar_separated(content: bytes) -> list[str | None]:
    return [page or None for page in content.decode("ascii").split("|")]


def test_ingest_writes_chunks_and_quarantines_invalid_files(spark, folder):
    input_dir = write_files(f"{folder}/in", REPORTS)
    output_dir = f"{folder}/out"
    for _ in range(2):
        assert ingest_folder(spark, input_dir, output_dir) == {
            "files": 6,
            "quarantined": 3,
            "chunks": 3,
        }
    assert collect_sorted_tuples(read_chunks(spark, output_dir)) == [
        ("a b/year=1/x%20+[1].txt", 3, 0, 100, repeat_word(100)),
        ("a b/year=1/x%20+[1].txt", 3, 1, 51, repeat_word(51)),
        ("copy/é.txt", 1, 0, 51, f"\ufeff{repeat_word(51)}"),
    ]
    assert collect_sorted_tuples(
        get_quarantine_table(spark, output_dir).read(), "source", "error"
    ) == [
        ("cut.txt", "corrupt"),
        ("deep/er/no +%20bytes.txt", "empty"),
        ("wide.txt", "corrupt"),
    ]


def test_ingests_hidden_and_deeply_nested_files(spark, folder, monkeypatch):
    monkeypatch.setattr(files, "FOLDERS_PER_TASK", 2)
    names = [
        ".c.txt",
        "_2024/d.txt",
        "_b.txt",
        "a.txt",
        "report 10:30.txt",
        "v/w/x/y/z.txt",
    ]
    input_dir = write_files(f"{folder}/in", dict.fromkeys(names, repeat_word(60)))
    counts = ingest_folder(spark, input_dir, f"{folder}/out")
    assert counts == {"files": 6, "quarantined": 0, "chunks": 6}
    assert collect_sorted_tuples(read_chunks(spark, f"{folder}/out"), "source") == list(
        zip(names)
    )
    assert collect_sorted_tuples(
        build_manifest(spark, input_dir, "*.txt"), "path"
    ) == list(zip(names))


def test_splitting_large_files_does_not_change_chunks(spark, folder, monkeypatch):
    long_text = "\f".join(
        f"é{n} 71-rpA\u2003{repeat_word(n % 9, 'wörd')}\n" for n in range(150)
    )
    large_files = {"long.txt": f"{long_text} {'x' * 900} {' ' * 900} {long_text}"}
    large_files["late.txt"] = long_text.encode() + b"\xff"
    input_dir = write_files(f"{folder}/in", {**REPORTS, **large_files})
    unsplit_counts = ingest_folder(spark, input_dir, f"{folder}/whole")
    monkeypatch.setattr(files, "PIECE_BYTES", 257)
    assert ingest_folder(spark, input_dir, f"{folder}/pieces") == unsplit_counts
    for read in (read_chunks, ingest.file_accounts):
        assert collect_sorted_tuples(
            read(spark, f"{folder}/pieces")
        ) == collect_sorted_tuples(read(spark, f"{folder}/whole"))


def test_retries_only_files_quarantined_for_storage_errors(
    spark, folder, tmp_path, monkeypatch
):
    texts = dict.fromkeys(
        ["good.txt", "lost.txt", "lost for good.txt", "lost/in.txt"], repeat_word(60)
    )
    root = f"file:{write_files(f'{folder}/in', {**texts, 'bad.txt': bytes([255])})}"
    initial_source = files.Folder(
        root, FaultyStorage(CallRecorder(tmp_path / "first"), "/lost")
    )
    retry_source = files.Folder(
        root, FaultyStorage(CallRecorder(tmp_path / "second"), "for good")
    )
    assert ingest_folder(spark, initial_source, folder) == {
        "files": 5,
        "quarantined": 4,
        "chunks": 1,
    }

    def raise_interrupted(*args):
        raise InterruptedError()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "_update_quarantine", raise_interrupted)
        retry_unreadable(spark, retry_source, folder)
    assert retry_unreadable(spark, retry_source, folder) == {
        "files": 1,
        "quarantined": 2,
        "chunks": 0,
    }
    assert set(retry_source.connect.opened.entries()) == {"lost.txt", "in.txt"}
    file_status_df = ingest.file_accounts(spark, folder)
    assert collect_sorted_tuples(
        file_status_df, "source", "runs", "error", "chunk_count"
    ) == [
        ("bad.txt", 1, "corrupt", 0),
        ("good.txt", 1, None, 1),
        ("lost for good.txt", 3, "unreadable", 0),
        ("lost.txt", 2, None, 1),
        ("lost/in.txt", 1, None, 1),
    ]
    assert collect_sorted_tuples(
        get_quarantine_table(spark, folder).read(), "source", "detail"
    ) == [
        ("bad.txt", "not valid UTF-8"),
        ("lost for good.txt", "OSError('checksum mismatch')"),
    ]


def test_empty_folder_yields_no_chunks_and_missing_folder_raises(
    spark, folder, tmp_path
):
    counts = ingest_folder(spark, str(tmp_path), folder)
    assert counts == {"files": 0, "quarantined": 0, "chunks": 0}
    assert read_chunks(spark, folder).isEmpty()
    with pytest.raises(Exception, match="FileNotFoundError"):
        ingest_folder(spark, f"{folder}/absent", folder)


def test_chunks_map_to_source_pages(spark):
    pages = [
        repeat_word(30),
        "",
        f"71-rpA {repeat_word(190)}",
        "71-rpA",
        repeat_word(30),
    ]
    rows = [("tail.txt", "\f".join(pages).encode()), ("bad.txt", b"\xff")]
    rows += [("kept.txt", f"{repeat_word(100)}\f{repeat_word(50)}\f10-year".encode())]
    assert collect_sorted_tuples(
        chunk_pages(extract(make_df(spark, rows, "path string, content binary")))
    ) == [
        ("kept.txt", 0, 1, 1, 100),
        ("kept.txt", 1, 2, 1, 50),
        ("kept.txt", 1, 3, 51, 1),
        ("tail.txt", 0, 1, 1, 30),
        ("tail.txt", 0, 3, 31, 70),
        ("tail.txt", 1, 3, 1, 100),
    ]


def test_ingest_paths_returns_one_status_per_path(spark, folder):
    input_dir = write_files(f"{folder}/in", REPORTS)
    write_files(folder, {"outside.txt": repeat_word(60)})
    expected = [
        ("../outside.txt", "missing", None, 0),
        ("a b/year=1/x%20+[1].txt", "ingested", 3, 2),
        ("copy", "missing", None, 0),
        ("copy//é.txt", "missing", None, 0),
        ("cut.txt", "corrupt", None, 0),
        ("cut.txt/below.txt", "missing", None, 0),
        ("deep/er/no +%20bytes.txt", "empty", None, 0),
        ("gone.pdf", "missing", None, 0),
        ("n" * 5000, "missing", None, 0),
        ("short.txt", "no_chunks", 1, 0),
        ("upper.TXT", "unsupported", None, 0),
    ]
    paths_df = make_df(spark, [row[:1] for row in expected] * 2, "path string")
    assert (
        collect_sorted_tuples(ingest_paths(paths_df, input_dir, f"{folder}/out"))
        == expected
    )
    assert read_chunks(spark, f"{folder}/out").count() == 2
    assert get_quarantine_table(spark, f"{folder}/out").read().count() == 9


def test_manifest_glob_is_case_sensitive_and_skips_empty_files(spark, folder):
    write_files(folder, {"x/a%41.pdf": b"same", "b.PDF": b"same", "c.pdf": b""})
    expected = [("x/a%41.pdf", 4, hashlib.sha256(b"same").hexdigest())]
    assert collect_sorted_tuples(build_manifest(spark, folder, "*.pdf")) == expected


def test_custom_extractor_isolates_failures_per_file(spark):
    files_df = make_df(
        spark,
        [("a.bar", b"a|| "), ("b.bar", b"\xff")],
        "path string, content binary",
        1,
    )
    extracted_df = extract(files_df, make_python_extractor(".bar", read_bar_separated))
    assert collect_sorted_tuples(
        assemble_documents(extracted_df), "source", "text", "pages", "error"
    ) == [
        ("a.bar", "a   ", 3, None),
        ("b.bar", None, None, "corrupt"),
    ]
    pages = collect_sorted_tuples(
        split_pages(extracted_df), "page_no", "page_text", "has_text"
    )
    assert pages == [(1, "a", True), (2, "", False), (3, " ", False)]


@pytest.mark.parametrize("deflate", [False, True])
def test_simple_pdf_extracts_page_text(deflate):
    first_page = rb"BT /F1 8 Tf (a \(b\) (c) \\ \351) Tj T* [(ker) -20 (ned) -300 <6761 70>] TJ (z) ' ET"
    document = pdf(first_page, b"0 0 m 9 9 l S", b"BT (last) Tj ET", deflate=deflate)
    assert simple_pdf.read_pages(document) == [
        "a (b) (c) \\ é\nkerned gap\nz",
        "",
        "last",
    ]


def test_unsupported_and_corrupt_pdfs_yield_distinct_errors_and_no_text(spark):
    corrupt = [b"text", pdf(b"(a) Tj")[:-20], pdf(b"(open Tj")]
    unsupported = [
        pdf(b"<0041> Tj", font=b"/Type0"),
        pdf(b"(abc) Tj", font=b"/TrueType /ToUnicode 9 0 R"),
        pdf(b"<010203> Tj"),
        pdf(b"BT (infl) Tj 18 0 Td (ation) Tj ET"),
        pdf(b"BT 1 0 0 1 9 700 Tm (infl) Tj 1 0 0 1 27 700 Tm (ation) Tj ET"),
    ]
    rows = [(f"{n}.pdf", content) for n, content in enumerate(corrupt + unsupported)]
    extracted_df = extract(
        make_df(spark, rows, "path string, content binary"),
        make_pdf_extractor("simple"),
    )
    outcomes = [
        row[1:]
        for row in collect_sorted_tuples(extracted_df, "source", "error", "page_texts")
    ]
    assert outcomes == [("corrupt", None)] * 3 + [("unsupported", None)] * 5
    with pytest.raises(ValueError, match="not a PDF parser"):
        make_pdf_extractor("whichever")


def test_sample_pdfs_are_ingested_unless_truncated(spark, sample_dir, folder):
    documents = {
        row["path"]: row["content"]
        for row in read_sample_rows(sample_dir, "raw_files")
        if row["path"].endswith(".pdf")
    }
    documents["known.pdf"] = pdf(
        *[b"BT (%s) Tj ET" % repeat_word(40).encode()] * 2, deflate=True
    )
    documents["cut.pdf"] = documents["known.pdf"][:200]
    extractor = make_python_extractor(".pdf", simple_pdf.read_pages)
    ingest_folder(
        spark, write_files(f"{folder}/in", documents), f"{folder}/out", extractor
    )

    truncated = {
        (path,) for path, content in documents.items() if b"%%EOF" not in content
    }
    assert (
        set(
            collect_sorted_tuples(
                get_quarantine_table(spark, f"{folder}/out").read(), "source"
            )
        )
        == truncated
    )
    chunks = collect_sorted_tuples(read_chunks(spark, f"{folder}/out"))
    assert ("known.pdf", 2, 0, 80, repeat_word(80)) in chunks and len(chunks) > 1
    assert all(
        page_count == documents[path].count(b"/Type /Page ")
        for path, page_count, *_ in chunks
    )


def test_chunk_files_round_trip_and_overwrite_previous_output(spark, folder):
    rows = [('a\\"b', None, 0, 7, "x\r\n \x00😀"), ("", 1, -1, None, "")]
    write_chunks(make_df(spark, [("old", 1, 1, 1, "old")], CHUNK_SCHEMA), folder)
    assert write_chunks(make_df(spark, rows, CHUNK_SCHEMA), folder) == 2
    assert collect_sorted_tuples(read_chunks(spark, folder)) == sorted(rows)
    assert collect_sorted_tuples(validate_chunks(spark, folder).good) == sorted(rows)
    shards = Path(folder, "data").rglob("part-*.json")
    lines = [line for shard in shards for line in shard.read_bytes().splitlines()]
    assert lines and all(list(json.loads(line)) == CHUNK_SCHEMA.names for line in lines)


def test_chunk_lines_are_validated_strictly(spark, folder):
    # The malformed lines are synthetic test data.
    valid_line = '{"source": "a", "chunk_index": 1, "chunk": "x"}'
    expected_errors = {
        valid_line + valid_line: "not_one_json_object",
        f"{valid_line},{valid_line}": "not_one_json_object",
        valid_line + "]}": "not_one_json_object",
        valid_line[:-1]: "not_one_json_object",
        valid_line.replace('"', "'"): "not_one_json_object",
        valid_line.replace("}", ', "extra": NaN}'): "not_one_json_object",
        f"[{valid_line}]": "not_one_json_object",
        "null": "not_one_json_object",
        valid_line.replace("}", ', "pages_count": {"a": 1, "a": 2}}'): "repeated_key",
        valid_line.replace("source", "Source"): "source_not_a_string",
        valid_line.replace("1", "1.0"): "chunk_index_not_an_integer",
        valid_line.replace("1", "1e0"): "chunk_index_not_an_integer",
        valid_line.replace("1", '"1"'): "chunk_index_not_an_integer",
        valid_line.replace("1", str(2**63)): "chunk_index_not_an_integer",
        valid_line.replace('"x"', "42"): "chunk_not_a_string",
    }
    valid_variants = [
        valid_line.replace(
            "}", ', "chunk_length": 5, "chunk_lenght": 6, "pages_count": "many"}'
        ),
        valid_line.replace(
            "}", ', "chunk_length": "5", "chunk_lenght": 6, "worker": {"slot": []}}'
        ),
        f" {valid_line}\r",
    ]
    write_files(
        folder,
        {"shard.jsonl": "\n".join([*expected_errors, "", " \t", *valid_variants])},
    )
    result = validate_chunks(spark, folder)
    assert dict(collect_sorted_tuples(result.bad, "line", "reason")) == expected_errors
    assert collect_sorted_tuples(result.good) == [
        ("a", None, 1, length, "x") for length in (None, 5, 6)
    ]


def test_reads_hidden_shards_and_skips_temporary_and_metadata_files(spark, folder):
    shards = ["a.jsonl", "_t.jsonl", ".u.json", "_old/v.jsonl", "_day=1/w.jsonl"]
    shards += [
        "b.log",
        "_d.log",
        "_e.jsonl.1",
        "_part-0",
        "_SUCCESS.jsonl",
        "_failed/x",
    ]
    ignored_files = [
        "_SUCCESS",
        "_temporary/0/part.json",
        ".gone.crc",
        "c.jsonl._COPYING_",
    ]
    line = '{"source": "%s", "chunk_index": 1, "chunk": "x"}\n'
    write_files(folder, {name: line % name for name in shards + ignored_files})
    write_files(
        folder, {"_z.gz": gzip.compress(f"\N{BYTE ORDER MARK}{line % 'z'}".encode())}
    )
    assert collect_sorted_tuples(
        validate_chunks(spark, folder).good, "source"
    ) == sorted(zip([*shards, "z"]))


def test_large_folder_listing_is_distributed_across_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(files, "LENGTHS_PER_TASK", 10)
    contents = {f"{size}.txt": "x" * size for size in range(60)}
    listing = files.Folder.at(spark, write_files(folder, contents)).find(spark, "*.txt")
    assert dict(collect_sorted_tuples(listing.rows, "path", "length")) == {
        k: len(v) for k, v in contents.items()
    }
    partition_counts_df = listing.rows.groupBy(F.spark_partition_id()).count()
    assert max(count for _, count in partition_counts_df.collect()) <= 10
