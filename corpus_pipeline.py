"""Convert raw documents to training token ids: filter, clean, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``docs``. ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables.

Every stage reads text without truncation, returns empty output for empty input, and passes extra
columns through regardless of name. Only ``token_ids`` and ``n_tokens`` are overwritten if present.
"""

import argparse
import json
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.llm.bpe_encoding import encode
from passagework.llm.byte_bpe import ByteBpe
from passagework.llm.decontamination import flag_leaks
from passagework.llm.jaccard_join import drop_near_duplicates
from passagework.llm.line_dedup import remove_boilerplate_lines
from passagework.llm.queries import MIN_QUALITY_SCORE, fit_quality_model, read
from passagework.session import build_session, create_temp_folder, setting
from passagework.sources.filesystem import FileSystem
from passagework.sources.tables import FolderTable

_logger = logging.getLogger("passagework")


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Cap the Arrow batch size. Stages share executors, which retain their largest buffers."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20)


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """Select ``needed``, plus a ``row`` struct that protects all columns from being overwritten."""
    return docs.select(*needed, F.struct("*").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier. Null text is scored as an empty string.

    The classifier is trained on the labelled documents in ``sf_dir``, so ``docs`` can be any other
    dataset. If the labels provide no signal, log a warning and keep all documents.
    """
    with _limit_arrow_batch_size(spark):
        model = fit_quality_model(spark, sf_dir)
    if not model.weights.any():
        _logger.warning(
            "the labels in %s teach nothing, so no document is rejected", sf_dir
        )
        return docs
    return docs.filter(model.score(F.col("text")) >= MIN_QUALITY_SCORE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and drop documents that contain only boilerplate.

    Frequently duplicated documents are not treated as boilerplate; the next stage deduplicates
    them. ``n_chars`` is recomputed. Rows whose text was already null or blank are kept.
    """
    cleaned_df = remove_boilerplate_lines(_packed(docs, "source", "text"))
    cleaned_df = cleaned_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    return cleaned_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the first per group. Blank text is kept."""
    with _limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or blank text are kept."""
    flagged_df = flag_leaks(
        _packed(docs, "doc_id", "text"), read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. ``text`` is decoded from the ids; null becomes empty."""
    with _limit_arrow_batch_size(spark):
        encoded_df = encode(docs, ByteBpe.load(spark), round_trip=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back.

    Output goes to ``folder``, or to a temporary folder by default. Completed stages are skipped,
    so an interrupted run can resume. Raises ``ValueError`` on output from a different ``sf_dir``.
    """
    folder = folder or create_temp_folder(spark, "corpus")
    origin = FileSystem(spark, sf_dir).qualify(sf_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = FolderTable(spark, f"{folder}/{name}")
        stored_origin = stage_table.properties().get("origin")
        if stored_origin is None:
            stage_table.overwrite(stage(spark, docs, sf_dir), origin=origin)
        elif stored_origin != origin:
            raise ValueError(
                f"{folder} holds the results of {stored_origin}, not of {origin}"
            )
        docs = stage_table.read()
    return docs


def count_documents_by_stage(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the output document count for each completed stage in ``folder``."""
    tables = {name: FolderTable(spark, f"{folder}/{name}") for name, _ in STAGES}
    return {
        name: table.read().count()
        for name, table in tables.items()
        if table.properties()
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument(
        "output", help="the folder for each stage's result; a rerun resumes there"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    run(spark, args.tables, args.output)
    print(json.dumps(count_documents_by_stage(spark, args.output)))


if __name__ == "__main__":
    main()
