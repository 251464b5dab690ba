"""Extract pages and documents from files. An unreadable file never fails the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.functions.text import has_words
from passagework.models.extractors import TEXT_LAYER_EXTRACTOR, Extractor
from passagework.session import ship_package


def extract(files: DataFrame, extractor: Extractor = TEXT_LAYER_EXTRACTOR) -> DataFrame:
    """Replace each file's ``path`` and ``content`` with ``source`` and extracted ``page_texts``.

    On failure, ``error`` is ``unreadable`` (storage error), ``missing`` (a listed file has a null
    length), ``unsupported`` (wrong extension, or rejected by the extractor), ``empty`` or
    ``corrupt``, and ``detail`` may give more context.
    """
    ship_package(files.sparkSession)
    has_fault_col = "fault" in files.columns
    fault = F.col("fault") if has_fault_col else F.lit(None)
    error = (
        F.when(fault.isNotNull(), "unreadable")
        .when(F.col("length").isNull() if has_fault_col else F.lit(False), "missing")
        .when(
            ~F.col("path").endswith(extractor.suffix) | F.col("is_unsupported"),
            "unsupported",
        )
        .when(F.col("content").isNull(), "unreadable")
        .when(F.octet_length("content") == 0, "empty")
        .when(F.col("page_texts").isNull(), "corrupt")
    )
    # Inlining a one-element array blocks predicate pushdown, which would re-extract per filter.
    extracted = files.select("*", F.inline(F.array(extractor.read(F.col("content")))))
    return (
        extracted.withColumns({"error": error, "detail": F.coalesce(fault, "detail")})
        .withColumn("page_texts", F.when(F.col("error").isNull(), F.col("page_texts")))
        .withColumnRenamed("path", "source")
        .drop("content", "fault", "is_unsupported")
    )


def split_pages(extracted: DataFrame) -> DataFrame:
    """Return one row per page of each readable file. Pages without text are not searchable."""
    pages = extracted.select(
        "source", F.posexplode("page_texts").alias("position", "text")
    )
    return pages.select(
        "source",
        (F.col("position") + 1).alias("page_no"),
        F.coalesce("text", F.lit("")).alias("page_text"),
        has_words("text").alias("has_text"),
    )


def assemble_documents(extracted: DataFrame) -> DataFrame:
    """Replace ``page_texts`` with the space-joined ``text`` and the page count, ``pages``."""
    return extracted.withColumns(
        {
            "text": F.array_join("page_texts", " ", null_replacement=""),
            "pages": F.array_size("page_texts").cast("long"),
        }
    ).drop("page_texts")


def get_failed_files(extracted: DataFrame) -> DataFrame:
    """Return the files to quarantine, with the reason extraction failed."""
    return (
        extracted.dropna(subset="error")
        .select("source", "error", "detail")
        .hint("rebalance")
    )
