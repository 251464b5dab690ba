"""Tests for report queries on small datasets with hand-computed expected results.

The questions, answers and corrupted words are synthetic test data.
"""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from passagework.functions.prompts import INSTRUCTIONS, REFUSAL
from passagework.queries import (
    answers,
    embedding,
    evaluation,
    log,
    monitoring,
    store,
    text,
)
from tests.awkward import write_tables
from tests.support import repeat_word, collect_sorted_tuples

SUNDAY = datetime(2025, 3, 9, 23, 59)
MONDAY = datetime(2025, 3, 10)


def vector(*values: float) -> list[float]:
    return [*values, *[0.0] * (768 - len(values))]


def hit(source, index, preview="", score=0.5) -> dict:
    return {
        "rank": 99,
        "source": source,
        "chunk_index": index,
        "score": score,
        "chunk": preview,
    }


def make_log_record(log_id, hits=(), answer="ok", question="q", time=SUNDAY) -> tuple:
    return log_id, time, time, None, question, hits, answer


def stored(source, index, content="text", embedding=None, doc_id="id") -> tuple:
    return doc_id, source, index, content, embedding


def chunk(source, index, content) -> tuple:
    return source, 1, index, None, content


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: collect_sorted_tuples(
        query(spark, write_tables(tmp_path, tables))
    )


THREE_HITS = [hit("a", 14), hit("a", 7), hit("b", 7)]
RECORDS_WITH_CITATIONS = [
    make_log_record(
        1, THREE_HITS, "SOURCE  02 (chunk 7), source 2, (Chunk 14) and Source 4"
    ),
    make_log_record(
        2, THREE_HITS, f"Sources 1, resource 1, source\t1, chunk 1{'0' * 18}"
    ),
    make_log_record(3, None, f"chunk {'9' * 18}"),
    make_log_record(4, THREE_HITS[:2], f"{REFUSAL} But see Source 2."),
    make_log_record(5, THREE_HITS, "chunk 7", time=MONDAY),
    make_log_record(6, THREE_HITS[:1], None, time=MONDAY),
]


def test_answer_citations(run):
    assert run(log.answer_citations, query_log=RECORDS_WITH_CITATIONS) == [
        (1, "chunk", 7, 2, "ambiguous", None),
        (1, "chunk", 14, 1, "matched", 1),
        (1, "source", 2, 1, "matched", 2),
        (1, "source", 4, 0, "unmatched", None),
        (3, "chunk", 10**18 - 1, 0, "unmatched", None),
        (4, "source", 2, 1, "matched", 2),
        (5, "chunk", 7, 2, "ambiguous", None),
    ]


def test_grounding_by_day(run):
    assert run(monitoring.grounding_by_day, query_log=RECORDS_WITH_CITATIONS) == [
        (SUNDAY.date(), "refused", 1, 0.25),
        (SUNDAY.date(), "uncited", 1, 0.25),
        (SUNDAY.date(), "unsupported", 2, 0.5),
        (MONDAY.date(), "grounded", 1, 0.5),
        (MONDAY.date(), "no_answer", 1, 0.5),
    ]


def test_citation_rank_usage(run):
    expected = [(1, 5, 1, 0.2, 2), (2, 4, 2, 0.5, 0), (3, 3, 0, 0.0, 0)]
    assert (
        run(monitoring.citation_rank_usage, query_log=RECORDS_WITH_CITATIONS)
        == expected
    )


def test_unanswered_questions(run):
    records = [
        make_log_record(
            1,
            [hit("a", 0, score=0.9), hit("a", 1, score=math.inf)],
            "ok",
            " Why\x1cÉ? ",
        ),
        make_log_record(2, [], REFUSAL, "WHY É?", MONDAY),
        make_log_record(3, [hit("a", 0, score=1.0)], None, "why É?", MONDAY),
        make_log_record(4, [], REFUSAL, "settled"),
        make_log_record(5, [], "ok", "settled"),
        make_log_record(6, [], REFUSAL, " "),
        make_log_record(7, [], REFUSAL.lower(), "no refusal"),
    ]
    expected = [("why É?", 2, 1, SUNDAY, MONDAY, 0.9)]
    assert run(monitoring.unanswered_questions, query_log=records) == expected


def test_source_usage(run):
    rows = [stored("a", 0), stored("a", 0), stored("a", 1), stored("b", 0)]
    records = [
        make_log_record(1, [hit("a", 0), hit("a", 0), hit(None, 1)]),
        make_log_record(2, [hit("a", 5), hit("A", 0)], time=MONDAY),
    ]
    expected = [("a", 2, 1, 2, 1, SUNDAY), ("b", 1, 0, 0, 0, None)]
    assert (
        run(monitoring.source_usage, vector_store=rows, query_log=records) == expected
    )


def test_most_retrieved_chunks(run):
    records = [
        make_log_record(1, [hit("b", 0), hit("b", 0), hit("c", 0)], question="x"),
        make_log_record(2, [hit("b", 0), hit("a", 0)], question="x"),
        make_log_record(3, [hit("b", 0), hit(None, 0)], question=None),
        make_log_record(4, [hit("c", 0)], question="X"),
        make_log_record(5, [hit("d", n) for n in range(25)], time=MONDAY),
    ]
    assert run(monitoring.most_retrieved_chunks, query_log=records) == [
        (date(2025, 3, 3), 1, "c", 0, 2, 2),
        (date(2025, 3, 3), 2, "b", 0, 1, 3),
        (date(2025, 3, 3), 3, "a", 0, 1, 1),
        *((MONDAY.date(), n + 1, "d", n, 1, 1) for n in range(20)),
    ]


def test_result_stability(run):
    records = [
        make_log_record(1, [hit("a", None, None), hit("a", 1, "x")], time=MONDAY),
        make_log_record(2, [hit(None, 1, "x"), hit(None, 2, "y"), hit(None, 2, "y")]),
        make_log_record(3, []),
        make_log_record(4, [hit("b", 1, "x"), hit("b", None, None)]),
        make_log_record(5, [hit("a", 1, "x")], question="asked once"),
    ]
    expected = [(1, 4, 2, 1.0, False), (4, 2, 1, approx(1 / 3), True)]
    assert run(monitoring.result_stability, query_log=records) == expected


def test_rebuild_prompts(run):
    preview = "😀" * 200
    rows = [
        stored("a", 0, preview + "z"),
        *[stored("a", 0, preview + "b")] * 2,
        stored("a", 1, "new"),
    ]
    hits = [hit("a", 0, preview), hit("a", 1, "old"), hit(None, None, None)]
    context = f"Source 1 (chunk 0):\n{preview}b\n\nSource 2 (chunk 1):\nold\n\n"
    context += "Source 3 (chunk ):\n\n\n"
    records = [make_log_record(1, hits), make_log_record(2, None, question=None)]
    assert run(log.rebuild_prompts, vector_store=rows, query_log=records) == [
        (1, 3, 1, f"Context:\n{context}\n\nQuestion: q\n\nAnswer:"),
        (2, 0, 0, "Context:\n\n\nQuestion: \n\nAnswer:"),
    ]


def test_answer_support(run):
    rows = [
        stored("a", 0, f"{'-' * 200}Loans ROSE"),
        stored("a", 1, "changed since"),
    ] * 2
    hits = [hit("a", 0, "-" * 200), hit("a", 1, "by 5%, école"), hit("b", 1, "loans")]
    records = [
        make_log_record(
            1, hits, "Loans,loans rose by 5.2 at ÉCOLE(Source 1)and chunk 1"
        ),
        make_log_record(2, None, "Source 3!"),
        make_log_record(3, hits, f"Sorry. {REFUSAL}"),
        make_log_record(4, hits, None),
    ]
    expected = [(1, 2, 8, 4, 2, 0.5), (2, 0, 0, 0, 0, None)]
    assert run(log.answer_support, vector_store=rows, query_log=records) == expected


def test_resolve_hit_sources(run):
    rows = [
        stored("a", 0, "x"),
        stored("a", 0, "x"),
        stored("a", 1, "y"),
        stored("b", 1, "y"),
    ]
    hits = [
        hit("a", 0, "x"),
        None,
        hit(None, 0, "x"),
        hit(None, 1, "y"),
        hit(None, 0, "X"),
    ]
    expected = [(1, 3, 0, 1, "a"), (1, 4, 1, 2, None), (1, 5, 0, 0, None)]
    assert (
        run(
            log.resolve_hit_sources,
            vector_store=rows,
            query_log=[make_log_record(1, hits)],
        )
        == expected
    )


def test_replay_logged_questions(run):
    hits = [
        hit("a", 0),
        hit("a", 0),
        hit("a", 1, score=math.nan),
        hit("gone", 0),
        hit(None, 0),
    ]
    assert run(
        log.replay_logged_questions,
        questions=[(8, "q", None), (7, "q", vector(1, 0)), (9, "blind", None)],
        vector_store=[stored("a", 0, embedding=vector(3, 4)), stored("a", 1)],
        query_log=[
            make_log_record(1, hits),
            make_log_record(2, None, question="blind"),
            make_log_record(3, question="Q"),
        ],
    ) == [(1, 7, 3, 2, 1, 0.5, approx(0.6)), (2, 9, 0, 0, 0, None, None)]


def test_reconcile_store(run):
    valid_text = repeat_word(20)
    chunks = [chunk("a", n, valid_text) for n in (0, 1, 1, 2, 3)] + [
        chunk("a", 4, repeat_word(19))
    ]
    rows = [stored("a", n, valid_text) for n in (1, 2, 2, 3, 4)] + [
        stored("a", 3, valid_text.upper())
    ]
    assert run(store.reconcile_store, chunks=chunks, vector_store=rows) == [
        ("a", 0, 1, 0, "missing"),
        ("a", 1, 2, 1, "ok"),
        ("a", 2, 1, 2, "repeated"),
        ("a", 3, 1, 2, "stale"),
        ("a", 4, 0, 1, "orphan"),
    ]


def test_chunk_index_gaps(run):
    rows = [stored("a", n) for n in (-4, 2, 2, 3, 65_530, 200_000)] + [
        stored("whole", 0)
    ]
    chunks = [
        chunk("a", n, repeat_word(20)) for n in (0, 0, 2, 65_535, 65_536, 200_001)
    ]
    chunks += [chunk("a", 1, "short"), chunk("A", 5, repeat_word(20))]
    expected = [("a", 0, 1, 2, 1), ("a", 4, 65_529, 0, 0), ("a", 65_531, 199_999, 2, 2)]
    assert run(store.chunk_index_gaps, chunks=chunks, vector_store=rows) == expected


def test_doc_id_collisions(run):
    rows = [
        stored("b", 0, "x"),
        stored("b", 0, "y"),
        stored("b", 1, "x"),
        stored("Z", 0, "x"),
    ]
    rows += [stored("a", 0, doc_id="rerun")] * 2
    assert run(store.doc_id_collisions, vector_store=rows) == [("id", 4, 3, 2, 2, "Z")]


RANKED_STORE_ROWS = [
    stored(source, n, f"word{n}", vector(1, n)) for n, source in enumerate("xaaxxxb")
]
QUESTIONS = [(1, "word6", vector(1, 0)), (2, None, None), (3, " ", vector(1, 0))]
LABELS = [
    (1, "a", 1),
    (1, "a", 0),
    (1, "b", 1),
    (1, "nowhere", 1),
    (2, "a", 1),
    (3, "x", 0),
]
EVALUATION_TABLES = {"questions": QUESTIONS, "relevance_labels": LABELS}


def test_top_k_evaluation(run):
    assert run(
        evaluation.top_k_evaluation, vector_store=RANKED_STORE_ROWS, **EVALUATION_TABLES
    ) == [
        (1, 2, 0.0, 0.0, 0.0),
        (3, 2, 0.5, 0.25, 0.25),
        (5, 2, 0.5, 0.25, 0.25),
        (8, 2, 0.5, 0.5, 0.25),
        (10, 2, 0.5, 0.5, 0.25),
    ]


def test_compare_embedders(run):
    rows = [
        *RANKED_STORE_ROWS,
        RANKED_STORE_ROWS[0],
        stored("a", 9, "no vector"),
        stored("x", 9, " ", vector(1, 9)),
    ]
    expected = [(1, 8, 8, 7, 3, 4), (2, 0, 0, 0, 0, 0), (3, 8, 0, 0, 0, 0)]
    assert (
        run(evaluation.compare_embedders, vector_store=rows, **EVALUATION_TABLES)
        == expected
    )


def test_retrieval_sweep(run):
    # Across the chunk sizes, the irrelevant report yields 4, 2, 1 and 0 chunks that score 1
    # and outrank the relevant chunks.
    reports = [
        ("x", repeat_word(200, "word6"), 1),
        ("a", repeat_word(60, "word6 other"), 1),
        ("b", None, 1),
    ]
    actual = run(
        evaluation.retrieval_sweep, extracted_docs=reports * 2, **EVALUATION_TABLES
    )
    first_relevant_rank_by_size = {50: 5, 100: 3, 200: 2, 400: math.inf}
    assert actual == [
        (size, k, 2, *((0.5, 0.25, approx(0.5 / rank)) if rank <= k else (0, 0, 0)))
        for size, rank in first_relevant_rank_by_size.items()
        for k in (3, 5, 8, 10)
    ]


def test_cleaning_effect_on_retrieval(run):
    reports = [
        ("a", f"{repeat_word(59)} word6", 1),
        ("figures", repeat_word(30, "word6 123456"), 1),
        ("charts", repeat_word(30, "word6 71-rpA"), 1),
    ]
    assert run(
        evaluation.cleaning_effect_on_retrieval,
        extracted_docs=reports,
        **EVALUATION_TABLES,
    ) == [
        ("cleaned", 2, 2, 0.5, 0.5, 0.25),
        ("gated", 1, 2, 0.5, 0.5, 0.5),
        ("raw", 3, 2, 0.5, 0.5, approx(1 / 6)),
    ]


def test_prompt_size_by_k(run):
    template_length = len(f"{INSTRUCTIONS}\n\nContext:\n\n\nQuestion: \n\nAnswer:")
    passage_length = len("Source 1 (chunk 0):\nword0\n\n")
    assert run(
        answers.prompt_size_by_k,
        vector_store=RANKED_STORE_ROWS,
        questions=QUESTIONS[:2],
    ) == [
        (
            k,
            2,
            template_length + (5 + hit_count * passage_length) / 2,
            template_length + 5 + hit_count * passage_length,
            source_count / 2,
        )
        for k, hit_count, source_count in [
            (1, 1, 1),
            (3, 3, 2),
            (5, 5, 2),
            (8, 7, 3),
            (10, 7, 3),
        ]
    ]


def test_date_code_damage(run):
    reports = [
        ("a", "71-rpA 10-year, 71-rpA", 1),
        ("b", "71-rpA\x1f٣٢-RAM 1212-abc-abc 1-abc", 1),
    ]
    assert run(text.date_code_damage, extracted_docs=[*reports, ("c", None, 1)]) == [
        ("10-year,", "r,", 1, 1, False),
        ("1212-abc-abc", "12-abc", 1, 1, False),
        ("71-rpA", "", 3, 2, True),
        ("٣٢-RAM", "", 1, 1, True),
    ]


# Boundary cases: exactly 20% digits, exactly 30% short hyphenated words, 39 words, and null text.
BORDERLINE_CHUNKS = [
    chunk("digits", 0, repeat_word(40, "abc²") + " "),
    chunk("hyphens", 0, f"{repeat_word(18, 'a-b')} {repeat_word(42)}"),
    *[chunk("short", 0, repeat_word(39))] * 2,
    chunk("blank", 0, None),
]


def test_gate_threshold_sweep(run):
    actual = {
        row[:3]: row[3:]
        for row in run(text.gate_threshold_sweep, chunks=BORDERLINE_CHUNKS)
    }
    expected = {
        (0, 20, 10): (2, 78, 3),
        (10, 40, 10): (0, 0, 4),
        (20, 40, 10): (1, 40, 3),
        (20, 40, 30): (2, 100, 2),
        (30, 20, 50): (4, 178, 1),
        (30, 60, 50): (1, 60, 3),
    }
    assert len(actual) == 36 and expected.items() <= actual.items()


def test_gate_profile_counts(run):
    actual = run(text.gate_profile_counts, chunks=BORDERLINE_CHUNKS)
    assert len(actual) == 15 and [row for row in actual if any(row[2:])] == [
        ("cloud", "empty", 1, 0, 1),
        ("cloud", "pass", 4, 178, 3),
        ("local", "empty", 1, 0, 1),
        ("local", "min_words", 2, 78, 1),
        ("local", "pass", 2, 100, 2),
        ("no_digits", "digit_ratio", 1, 40, 1),
        ("no_digits", "empty", 1, 0, 1),
        ("no_digits", "min_words", 2, 78, 1),
        ("no_digits", "pass", 1, 60, 1),
    ]


def test_stage_counts(run):
    report = (
        "a",
        f"{repeat_word(100)} 71-rpA {repeat_word(100, '12')} {repeat_word(50)}",
        1,
    )
    expected = [("a", 3, 6, 500, 4, 2, 200), ("b", 1, 0, 0, 0, 0, 0)]
    reports = [report, report, ("a", None, 1), ("b", " ", None)]
    assert run(text.stage_counts, extracted_docs=reports) == expected


def test_embedding_profile(run):
    vectors = [
        None,
        [],
        [3.0, 4.0],
        [0.0, -1.0],
        [0.0, -0.0],
        [math.nan, 0.0],
        [None, 1.0],
    ]
    rows = [stored("a", 0, embedding=vec) for vec in [*vectors, [2.0] * 9]]
    actual = run(embedding.embedding_profile, vector_store=rows)
    assert [row[:-1] for row in actual] == [
        (-1, 1, 0, 0, None, None, None),
        (0, 1, 0, 0, None, None, None),
        (2, 5, 2, 1, 1.0, 3.0, 5.0),
        (9, 1, 0, 0, approx(6), approx(6), approx(6)),
    ]
    assert (actual[0][-1], actual[1][-1], actual[3][-1]) == (None, [], [2.0] * 5)


def test_embedding_backlog(run):
    chunks = [chunk("a", n, repeat_word(20)) for n in (0, 1, 1, 2, 3, 4, 5, 6)] + [
        chunk("b", 0, "short")
    ]
    rows = [stored("a", 0, embedding=vector(1)), stored("a", 1, embedding=vector(0))]
    expected = [("a", 6, 6 * 99, 2, 20.0)]
    assert (
        run(embedding.embedding_backlog, chunks=chunks, vector_store=rows) == expected
    )


def test_embedding_drift(run):
    rows = [stored("a", n, embedding=vector(1, 0)) for n in range(3)]
    inserts = [
        *[(1, SUNDAY, *stored("a", 0, embedding=vector(2, 0)))] * 2,
        (2, SUNDAY, *stored("a", 1, embedding=vector(3, 4))),
        (3, SUNDAY, *stored("a", 2, "rewritten", vector(0, 1))),
        (4, MONDAY, *stored("a", 0, embedding=vector(24, 7))),
    ]
    assert run(embedding.embedding_drift, vector_store=rows, store_inserts=inserts) == [
        ("a", SUNDAY, 2, approx(0.8), approx(0.6), True),
        ("a", MONDAY, 1, approx(0.96), approx(0.96), False),
    ]
