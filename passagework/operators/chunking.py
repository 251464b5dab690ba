"""Clean and chunk documents. Rows are processed independently, so no text is shuffled."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.functions import text as T


@dataclass(frozen=True)
class Chunking:
    """Chunking config: split every ``size`` words, keep chunks over ``longer_than`` words."""

    size: int = 100
    longer_than: int = 50
    date_pattern: str | None = T.DATE_CODE


DEFAULT_CHUNKING = Chunking()


def clean(documents: DataFrame, date_pattern: str = T.DATE_CODE) -> DataFrame:
    """Strip date codes, adding ``clean_text``, ``codes_removed`` and ``word_count``."""
    code_count = F.coalesce(F.regexp_count("text", F.lit(date_pattern)), F.lit(0))
    return documents.withColumns(
        {
            "clean_text": T.clean_text("text", date_pattern),
            "codes_removed": code_count.cast("long"),
        }
    ).withColumn("word_count", T.normalized_word_count("clean_text"))


def cut(documents: DataFrame, chunking: Chunking = DEFAULT_CHUNKING) -> DataFrame:
    """Clean each row's ``text`` and split it into non-overlapping chunks indexed from 0.

    ``kept`` is false for a short trailing chunk. Other columns pass through, with ``pages``
    renamed to ``pages_count``.
    """
    passthrough_cols = [name for name in documents.columns if name != "text"]
    chunks = T.split_into_word_chunks(
        T.clean_text("text", chunking.date_pattern), chunking.size
    )
    return (
        documents.select(
            *passthrough_cols, F.posexplode(chunks).alias("position", "chunk")
        )
        .select(
            *passthrough_cols,
            F.col("position").cast("long").alias("chunk_index"),
            T.normalized_word_count("chunk").alias("chunk_length"),
            "chunk",
        )
        .withColumn("kept", F.col("chunk_length") > chunking.longer_than)
        .withColumnRenamed("pages", "pages_count")
    )


def long_chunks(
    documents: DataFrame, chunking: Chunking = DEFAULT_CHUNKING
) -> DataFrame:
    """Return the chunks that are long enough to ingest."""
    return cut(documents, chunking).filter("kept").drop("kept")


def chunk_pages(
    extracted: DataFrame, chunking: Chunking = DEFAULT_CHUNKING
) -> DataFrame:
    """Map each kept chunk to the pages it spans, with the chunk's word range for each page.

    ``extracted`` has one row per ``source``, with its ``page_texts``. Only per-page word counts
    are needed, because pages and chunks are both located by word offset within the report.
    """
    pages = extracted.select(
        "source", F.posexplode("page_texts").alias("position", "text")
    )
    pattern = chunking.date_pattern
    size = F.lit(chunking.size)
    word_count = T.word_count(
        T.strip_date_codes("text", pattern) if pattern else "text"
    )
    source_window = Window.partitionBy("source")
    end = F.sum("words").over(source_window.orderBy("position"))
    page_offsets = pages.select(
        "source", "position", word_count.alias("words")
    ).withColumns(
        {
            "start": end - F.col("words"),
            "end": end,
            "total": F.sum("words").over(source_window),
        }
    )
    first, last = (
        F.call_function("div", pos, size) for pos in (F.col("start"), F.col("end") - 1)
    )
    chunk_indices = F.when(F.col("words") > 0, F.sequence(first, last))
    chunk_start = F.col("chunk_index") * size
    overlap_start = F.greatest("start", chunk_start)
    return (
        page_offsets.withColumn("chunk_index", F.explode(chunk_indices))
        .filter(F.least(size, F.col("total") - chunk_start) > chunking.longer_than)
        .select(
            "source",
            "chunk_index",
            (F.col("position") + 1).alias("page_no"),
            (overlap_start - chunk_start + 1).cast("int").alias("first_word"),
            (F.least("end", chunk_start + size) - overlap_start)
            .cast("int")
            .alias("word_count"),
        )
    )
