"""Shared fragments for ``*_SQL`` statements. A ``relation`` is a name or parenthesized subquery."""

from string import ascii_lowercase, ascii_uppercase

from passagework.functions.prompts import INSTRUCTIONS, REFUSAL
from passagework.functions.text import DECIMAL_DIGITS, OTHER_DIGITS, WHITE_SPACE

DATE_CODE_PATTERN = f"[{DECIMAL_DIGITS}]{{2}}-[a-zA-Z]{{3}}"
STORE_COLUMNS = "doc_id, source, chunk_index, chunk_text, embedding"
CHUNK_COLUMNS = "source, pages_count, chunk_index, chunk_length, chunk"

IS_REFUSAL = f"coalesce(contains(answer, '{REFUSAL}'), false)"
SCORES = "[h.score FOR h IN coalesce(retrieved_chunks, []) IF isfinite(h.score)]"
TOP_SCORE = f"list_max({SCORES})"

LOGGED_HITS = """(
    SELECT log_id, logged_at, question, rank::INT AS rank, hit IS NOT NULL AS present,
           hit.source, hit.chunk_index, hit.score, hit.chunk
    FROM (SELECT *, unnest(retrieved_chunks) AS hit,
                 generate_subscripts(retrieved_chunks, 1) AS rank FROM query_log))"""

QUALITY_METRICS = f"""
    count(*) AS queries, avg({TOP_SCORE}) AS mean_top_score, min({TOP_SCORE}) AS min_top_score,
    list_avg(flatten(list({SCORES}))) AS mean_hit_score,
    avg((coalesce(len(retrieved_chunks), 0) = 0)::INT) AS no_hit_share,
    avg({IS_REFUSAL}::INT) AS refusal_share"""

ACCEPTED_INSERTS = """(
    SELECT * FROM store_inserts
    WHERE doc_id IS NOT NULL AND source IS NOT NULL
      AND chunk_index IS NOT NULL AND chunk_text IS NOT NULL)"""

LATEST_INSERTS = f"""(
    SELECT * FROM {ACCEPTED_INSERTS}
    QUALIFY row_number() OVER (
        PARTITION BY source, chunk_index ORDER BY run_at DESC, insert_id DESC) = 1)"""

LATEST_FILE_EVENTS = """(
    SELECT * FROM file_notifications WHERE event_type IN ('finalize', 'delete')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1)"""

UPDATED_STORE = f"""(
    SELECT * FROM (
        SELECT {STORE_COLUMNS} FROM {LATEST_INSERTS}
        UNION ALL SELECT * FROM vector_store ANTI JOIN {LATEST_INSERTS} USING (source, chunk_index))
    ANTI JOIN (SELECT path AS source FROM {LATEST_FILE_EVENTS} WHERE event_type = 'delete')
    USING (source))"""

CONTEXT = """coalesce(string_agg(
    'Source ' || rank || concat(' (chunk ', chunk_index, '):\n', chunk_text, '\n\n'),
    '' ORDER BY rank), '')"""
PROMPT_BODY = (
    f"concat('Context:\n', {CONTEXT}, '\n\nQuestion: ', question, '\n\nAnswer:')"
)
PROMPT = f"'{INSTRUCTIONS}\n\n' || {PROMPT_BODY}"
EXTRACTIVE_ANSWER = f"""coalesce(
    arg_min('Source 1 (chunk ' || chunk_index || ') states: "' || chunk_text || '"', rank),
    '{REFUSAL}')"""


def words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITE_SPACE}]+')"


def extract_terms(text: str) -> str:
    lowered = (
        f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return rf"regexp_extract_all({lowered}, '[\p{{L}}\p{{M}}\p{{N}}]+')"


def remove_date_codes(text: str) -> str:
    return f"regexp_replace({text}, '{DATE_CODE_PATTERN}', '', 'g')"


def split_into_chunks(relation: str, size: int = 100, cleaned: bool = True) -> str:
    """Replace ``text`` with ``chunk_index``, ``chunk_length`` and ``chunk``; keep short chunks."""
    return f"""(
    SELECT * EXCLUDE (piece), len(piece) AS chunk_length, array_to_string(piece, ' ') AS chunk
    FROM (
        SELECT * EXCLUDE (w), unnest(range(0, len(w), {size})) // {size} AS chunk_index,
               unnest([w[i + 1 : i + {size}] FOR i IN range(0, len(w), {size})]) AS piece
        FROM (SELECT * EXCLUDE (text),
                     {words(remove_date_codes("text") if cleaned else "text")} AS w
              FROM {relation})))"""


def split_into_long_chunks(relation: str, size: int = 100, cleaned: bool = True) -> str:
    return f"(SELECT * FROM {split_into_chunks(relation, size, cleaned)} WHERE chunk_length > {size // 2})"


def with_quality_counts(relation: str) -> str:
    """Add the four count columns used by the quality gate."""
    return f"""(
    SELECT *, length(coalesce(chunk, '')) AS char_count,
           len(regexp_extract_all(coalesce(chunk, ''), '[{DECIMAL_DIGITS}{OTHER_DIGITS}]'))
               AS digit_count,
           len({words("chunk")}) AS word_count,
           len([w FOR w IN {words("chunk")} IF contains(w, '-') AND length(w) <= 6]) AS hyphen_words
    FROM {relation})"""


def reject_reason(max_digit_pct=20, min_words=40, max_hyphen_pct=30) -> str:
    return f"""CASE WHEN word_count = 0 THEN 'empty'
        WHEN digit_count * 100 > char_count * {max_digit_pct} THEN 'digit_ratio'
        WHEN word_count < {min_words} THEN 'min_words'
        WHEN hyphen_words * 100 > word_count * {max_hyphen_pct} THEN 'hyphen_ratio' END"""


def gated(relation: str, **thresholds) -> str:
    """Select the chunks that pass the quality gate, copying ``chunk`` to ``chunk_text``."""
    return f"""(
    SELECT *, chunk AS chunk_text FROM {with_quality_counts(relation)}
    WHERE {reject_reason(**thresholds)} IS NULL)"""


def embedded(relation: str, text: str, width: int) -> str:
    """Add an ``embedding`` column computed from ``text`` with the hashing model."""
    return f"""(
    WITH texts AS MATERIALIZED (SELECT * FROM {relation}),
    hashes AS (
        SELECT t, ('0x' || md5(unnest({words("t")}))[1:8])::BIGINT % {2 * width} AS h
        FROM (SELECT DISTINCT {text} AS t FROM texts)),
    places AS (
        SELECT t, h % {width} AS place, sum(if(h < {width}, 1, -1)) AS total
        FROM hashes GROUP BY ALL),
    vectors AS (
        SELECT t, list(coalesce(total, 0)::DOUBLE ORDER BY place) AS embedding
        FROM (SELECT t, unnest(range({width})) AS place FROM (SELECT DISTINCT t FROM places))
        LEFT JOIN places USING (t, place) GROUP BY t)
    SELECT texts.*, embedding FROM texts LEFT JOIN vectors ON t = {text})"""


EMBEDDED_QUESTIONS = embedded(
    "(SELECT query_id, question FROM questions)", "question", 384
)
DISTINCT_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM question_feed)"


def usable(relation: str, width: int = 768) -> str:
    return f"""(
    SELECT * FROM {relation}
    WHERE len(embedding) = {width} AND len([x FOR x IN embedding IF isfinite(x)]) = {width}
      AND len([x FOR x IN embedding IF x <> 0]) > 0)"""


def scored(questions: str, store: str, key="query_id", width=768, on="true") -> str:
    """Select the question key, store row and cosine ``score`` for each pair matching ``on``."""
    # DuckDB's cosine similarity fails on nulls even in filtered-out rows, so copy the vectors.
    null_safe_select = (
        "SELECT * REPLACE ([coalesce(x, 0) FOR x IN embedding] AS embedding)"
    )
    return f"""(
    WITH q AS MATERIALIZED ({null_safe_select} FROM {usable(questions, width)}),
         s AS MATERIALIZED ({null_safe_select} FROM {usable(store, width)})
    SELECT q.{key}, s.* EXCLUDE (embedding),
           list_cosine_similarity(q.embedding, s.embedding) AS score
    FROM q JOIN s ON {on})"""


def bm25_scores(passages: str) -> str:
    """Compute the BM25 ``score`` for each question and distinct passage that share a term."""
    return f"""(
    WITH texts AS (
        SELECT *, {extract_terms("chunk_text")} AS terms
        FROM (SELECT DISTINCT source, chunk_index, chunk_text FROM {passages})),
    postings AS (
        SELECT source, chunk_index, chunk_text, term, length, count(*) AS f,
               count(*) OVER (PARTITION BY term) AS n
        FROM (SELECT *, unnest(terms) AS term, len(terms) AS length FROM texts)
        GROUP BY source, chunk_index, chunk_text, term, length)
    SELECT query_id, source, chunk_index, chunk_text,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM (SELECT DISTINCT query_id, unnest({extract_terms("question")}) AS term FROM questions)
    JOIN postings USING (term),
         (SELECT count(*) AS total, avg(len(terms)) AS mean_length FROM texts)
    GROUP BY ALL)"""


def best(
    scores: str, k: int, key="query_id", ties="source, chunk_index, chunk_text"
) -> str:
    """Select the top ``k`` rows per question, adding ``rank`` and ``distance``."""
    return f"""(
    SELECT *, 1 - score AS distance,
           row_number() OVER (PARTITION BY {key} ORDER BY round(score, 9) DESC, {ties})::INT AS rank
    FROM {scores} QUALIFY rank <= {k})"""


TOP_TEN_HITS = best(scored("questions", "vector_store"), 10)
