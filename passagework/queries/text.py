"""Queries on report text: extraction, cleaning, chunking and the quality gate."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.functions.text import MONTHS, word_count
from passagework.models.extractors import (
    TEXT_LAYER_EXTRACTOR,
    Extractor,
    make_pdf_extractor,
)
from passagework.operators import chunking, corpus_reports, quality
from passagework.operators.extraction import extract
from passagework.plans.ingest import save_documents, save_pages
from passagework.queries import sql_parts as sql
from passagework.schemas import CHUNK_KEY
from passagework.session import create_temp_folder
from passagework.sources.chunk_files import read_chunks, write_chunks
from passagework.sources.datasets import read_table
from passagework.sources.tables import FolderTable, get_quarantine_table

TEXT_FILES_SQL = """(
    SELECT path AS source, octet_length(content) AS size,
           string_split(nullif(try(decode(content)), ''), chr(12)) AS page_texts
    FROM raw_files WHERE suffix(path, '.txt'))"""


def _read_raw_files(
    spark: SparkSession, data_dir: str, extractor: Extractor = TEXT_LAYER_EXTRACTOR
) -> DataFrame:
    files = read_table(spark, data_dir, "raw_files").select("path", "content")
    return files.filter(F.col("path").endswith(extractor.suffix))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pages of each readable text report, flagging those with searchable text."""
    folder = create_temp_folder(spark, "pages")
    save_pages(_read_raw_files(spark, data_dir), folder)
    return FolderTable(spark, folder).read()


PAGES_SQL = f"""
SELECT source, page_no::INT AS page_no, page_text, len({sql.words("page_text")}) > 0 AS has_text
FROM (SELECT source, unnest(page_texts) AS page_text, generate_subscripts(page_texts, 1) AS page_no
      FROM {TEXT_FILES_SQL})"""


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text report as one document with its page count, or its error if quarantined."""
    folder = create_temp_folder(spark, "documents")
    save_documents(_read_raw_files(spark, data_dir), folder)
    quarantined = get_quarantine_table(spark, folder).read().select("source", "error")
    return (
        FolderTable(spark, folder)
        .read()
        .unionByName(quarantined, allowMissingColumns=True)
    )


DOCUMENTS_SQL = f"""
SELECT source, array_to_string(page_texts, ' ') AS text, len(page_texts) AS pages,
       CASE WHEN size = 0 THEN 'empty' WHEN page_texts IS NULL THEN 'corrupt' END AS error
FROM {TEXT_FILES_SQL}"""


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip date codes, normalize whitespace, and count removed codes and words per document."""
    documents = read_table(spark, data_dir, "extracted_docs", spread=True)
    return chunking.clean(documents).drop("text", "pages")


CLEAN_DOCUMENTS_SQL = f"""
SELECT source, if(text IS NULL, NULL, coalesce(array_to_string(w, ' '), '')) AS clean_text,
       len(regexp_extract_all(coalesce(text, ''), '{sql.DATE_CODE_PATTERN}')) AS codes_removed,
       len(w) AS word_count
FROM (SELECT *, {sql.words(sql.remove_date_codes("text"))} AS w FROM extracted_docs)"""


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into 100-word chunks, flagging short trailing chunks that ingest drops."""
    return chunking.cut(read_table(spark, data_dir, "extracted_docs", spread=True))


DOCUMENT_CHUNKS_SQL = f"""
SELECT source, pages AS pages_count, chunk_index, chunk_length, chunk, chunk_length > 50 AS kept
FROM {sql.split_into_chunks("extracted_docs")}"""


def export_chunks_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the long chunks through JSON Lines files. Stored lengths are not trusted."""
    is_long = word_count("chunk") > chunking.DEFAULT_CHUNKING.longer_than
    folder = create_temp_folder(spark, "export")
    write_chunks(read_table(spark, data_dir, "chunks").filter(is_long), folder)
    return read_chunks(spark, folder)


LONG_CHUNKS_SQL = f"SELECT * FROM chunks WHERE len({sql.words('chunk')}) > 50"


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's character, digit, word and hyphen-word counts, and any reject reason."""
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    return quality.assess_quality(chunks.select(*CHUNK_KEY, "chunk")).drop("chunk")


QUALITY_GATE_SQL = f"""
SELECT source, chunk_index, char_count, digit_count, word_count, hyphen_words,
       {sql.reject_reason()} AS reject_reason
FROM {sql.with_quality_counts("chunks")}"""


def gate_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and rejected chunks, by reason, for each of the three quality gate profiles."""
    return corpus_reports.count_by_verdict(
        read_table(spark, data_dir, "chunks", spread=True)
    )


PROFILE_COUNTS_SQL = f"""
WITH profiles(profile, digits, min_words) AS (
    VALUES ('local', 20, 40), ('cloud', 20, 20), ('no_digits', 0, 40))
SELECT profile, verdict, count(source) AS chunk_count,
       coalesce(sum(word_count), 0)::BIGINT AS word_count, count(DISTINCT source) AS source_count
FROM (SELECT *, unnest({["pass", *quality.REJECT_REASONS]}) AS verdict FROM profiles)
LEFT JOIN {sql.with_quality_counts("chunks")}
  ON verdict = coalesce({sql.reject_reason("digits", "min_words")}, 'pass')
GROUP BY profile, verdict"""


def gate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained chunks and words, and fully rejected reports, for 36 threshold settings."""
    threshold_grid = product((0, 10, 20, 30), (20, 40, 60), (10, 30, 50))
    chunks = read_table(spark, data_dir, "chunks", spread=True)
    sweep = corpus_reports.sweep_thresholds(
        chunks, [quality.QualityGate(*thresholds) for thresholds in threshold_grid]
    )
    pct_columns = ("max_digit_pct", "max_hyphen_pct")
    return sweep.withColumns({name: F.col(name).cast("int") for name in pct_columns})


THRESHOLD_SWEEP_SQL = f"""
SELECT d AS max_digit_pct, w AS min_words, h AS max_hyphen_pct,
       count(*) FILTER (passes) AS kept_chunks,
       sum(if(passes, word_count, 0))::BIGINT AS kept_words,
       count(DISTINCT source) - count(DISTINCT source) FILTER (passes) AS lost_sources
FROM (SELECT *, word_count > 0 AND {sql.reject_reason("d", "w", "h")} IS NULL AS passes
      FROM (SELECT *, unnest([0, 10, 20, 30]) AS d
            FROM (SELECT *, unnest([20, 40, 60]) AS w
                  FROM (SELECT unnest([10, 30, 50]) AS h)))
      LEFT JOIN {sql.with_quality_counts("chunks")} ON source IS NOT NULL)
GROUP BY d, w, h"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count chunks and words per report after chunking, the length filter and the quality gate."""
    return corpus_reports.count_by_stage(
        read_table(spark, data_dir, "extracted_docs", spread=True)
    )


STAGE_COUNTS_SQL = f"""
SELECT source, document_count, count(chunk) AS chunk_count,
       coalesce(sum(word_count), 0)::BIGINT AS word_count,
       count(*) FILTER (word_count > 50) AS long_chunks, count(*) FILTER (clean) AS clean_chunks,
       sum(if(clean, word_count, 0))::BIGINT AS clean_words
FROM (SELECT source, count(*) AS document_count FROM extracted_docs GROUP BY source)
LEFT JOIN (SELECT *, word_count > 50 AND {sql.reject_reason()} IS NULL AS clean
           FROM {sql.with_quality_counts(sql.split_into_chunks("extracted_docs"))}) USING (source)
GROUP BY source, document_count"""


def date_code_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words altered by date code removal, distinguishing chart dates from real terms."""
    documents = read_table(spark, data_dir, "extracted_docs", spread=True)
    return corpus_reports.audit_date_cleaning(documents)


DAMAGED_WORDS_SQL = f"""
SELECT word, {sql.remove_date_codes("word")} AS remainder, count(*) AS occurrences,
       count(DISTINCT source) AS source_count,
       length(word) = 6 AND lower(reverse(word[4:])) IN {MONTHS} AS is_chart_date
FROM (SELECT source, unnest({sql.words("text")}) AS word FROM extracted_docs)
WHERE regexp_matches(word, '{sql.DATE_CODE_PATTERN}') GROUP BY word"""


def locate_chunk_pages(
    spark: SparkSession, data_dir: str, pdf_parser: str = "simple"
) -> DataFrame:
    """Map each chunk of the text and PDF reports to its source pages, for citation lookups."""
    extractors = (TEXT_LAYER_EXTRACTOR, make_pdf_extractor(pdf_parser))
    texts, pdfs = (
        extract(_read_raw_files(spark, data_dir, extractor), extractor)
        for extractor in extractors
    )
    return chunking.chunk_pages(texts.unionByName(pdfs))
