import json

import pytest

import corpus_pipeline
from passagework.llm.queries import TABLE_SCHEMAS
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    replace_random_words,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEM = make_random_text("item", 30)
CLEAN_DOCS = {n: make_random_text(n, 120) for n in range(200)}
LOW_QUALITY_DOCS = {
    n: make_random_text(n, 120).replace(" ", "$$$ ") for n in range(200, 260)
}
DOCS_WITH_BOILERPLATE = {
    n: f"share this page\n{CLEAN_DOCS[n]}" for n in range(0, 200, 10)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    300: CLEAN_DOCS[10],
    301: replace_random_words(CLEAN_DOCS[11], 0, 1),
    302: f"{make_random_text(-1, 90)} {BENCHMARK_ITEM}",
}


def documents(spark, pairs):
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return table(spark, rows, TABLE_SCHEMAS["documents"])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("tables")
    texts = {
        **CLEAN_DOCS,
        **LOW_QUALITY_DOCS,
        **DOCS_WITH_BOILERPLATE,
        **DUPLICATE_AND_CONTAMINATED_DOCS,
    }
    documents(spark, texts.items()).write.parquet(f"{data_dir}/documents.parquet")
    rows_by_table = {
        "labels": [(n, int(n in CLEAN_DOCS), 0) for n in range(250)],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for name, rows in rows_by_table.items():
        table(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_outputs_only_clean_documents_and_reuses_results_on_rerun(
    spark, tables, folder
):
    actual = sorted(corpus_pipeline.run(spark, tables, folder).collect())
    assert {row.doc_id: row.text for row in actual} == CLEAN_DOCS
    assert [row.token_ids for row in actual] == brute_force.token_ids(
        list(CLEAN_DOCS.values())
    )
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in actual
    )
    first_files, second_files = (
        corpus_pipeline.run(spark, tables, folder).inputFiles() for _ in range(2)
    )
    assert sorted(first_files) == sorted(second_files)


def test_interrupted_run_resumes_only_with_same_input(
    spark, tables, folder, tmp_path, monkeypatch, capsys
):
    def filter_docs(spark, docs, sf_dir):
        return docs.filter("doc_id < 100")

    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_docs), ("second", interrupt)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tables, folder)
    assert corpus_pipeline.count_documents_by_stage(spark, folder) == {"first": 100}

    documents(spark, LOW_QUALITY_DOCS.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.run(spark, str(tmp_path), folder)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", interrupt), ("second", filter_docs)]
    )
    corpus_pipeline.main([f"{tables}/", folder])
    assert json.loads(capsys.readouterr().out) == {"first": 100, "second": 100}


def test_keeps_one_intact_copy_when_duplicates_are_a_third_of_source(spark, tables):
    text = "\n".join(make_random_text(f"paragraph {n}", 60) for n in range(6))
    duplicates = {
        n: text if n < 550 else replace_random_words(text, n, 1)
        for n in range(500, 600)
    }
    docs = documents(
        spark, {**CLEAN_DOCS, **DOCS_WITH_BOILERPLATE, **duplicates}.items()
    )
    for stage in (
        corpus_pipeline.strip_boilerplate,
        corpus_pipeline.keep_one_of_each_group,
    ):
        docs = stage(spark, docs, tables)
    assert {row.doc_id: row.text for row in docs.collect()} == {**CLEAN_DOCS, 500: text}


def test_unlabelled_documents_are_filtered_by_model_trained_on_input_tables(
    spark, tables, tmp_path
):
    docs = documents(
        spark,
        [
            (900, make_random_text(900, 120)),
            (901, make_random_text(901, 120).replace(" ", "$$$ ")),
        ],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_good_quality(spark, docs, tables), "doc_id"
    ) == [(900,)]
    for name in "documents", "labels":
        table(spark, [], TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    pairs = [
        *enumerate(EDGE_CASE_TEXTS, 400),
        *CLEAN_DOCS.items(),
        (None, make_random_text(-2, 60_000)),
        (1, CLEAN_DOCS[1]),
    ]
    docs = documents(spark, pairs).union(
        table(spark, [[None] * 5], TABLE_SCHEMAS["documents"])
    )
    docs = with_conflicting_columns(
        docs, "score", "contaminated", "n_lines", "component_id"
    )
    result_df = stage(spark, docs, tables)
    assert set(CLEAN_DOCS.values()) <= {
        row.text for row in collect_and_check_passthrough(result_df)
    }
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
    assert stage(spark, documents(spark, []), tables).collect() == []
