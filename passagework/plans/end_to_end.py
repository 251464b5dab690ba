"""A resumable end-to-end job for ingestion, indexing and question answering."""

from pyspark.sql import DataFrame

from passagework.models.embedders import Embedder
from passagework.models.extractors import TEXT_LAYER_EXTRACTOR, Extractor
from passagework.operators.answering import OFFLINE_ANSWERER, Answerer
from passagework.plans.asking import ask_snapshot
from passagework.plans.counts import Counts, report
from passagework.plans.indexing import save_snapshot
from passagework.plans.ingest import ingest_folder
from passagework.sources.chunk_files import read_chunks
from passagework.sources.log_files import read_log
from passagework.sources.versions import VersionedFolder


def answer_from_files(
    questions: DataFrame,
    input_folder: str,
    run_folder: str,
    embedder: Embedder,
    extractor: Extractor = TEXT_LAYER_EXTRACTOR,
    answerer: Answerer = OFFLINE_ANSWERER,
    k: int = 10,
) -> tuple[DataFrame, dict[str, Counts]]:
    """Answer ``questions`` from a folder of reports. Returns the log and each stage's counts.

    Writes ``chunks``, ``snapshot`` and ``log`` under ``run_folder``. A rerun with the same folder
    skips completed stages and processes only the questions that are not yet logged.
    """
    spark = questions.sparkSession
    chunks_folder, snapshot_folder, log_folder = (
        f"{run_folder}/{name}" for name in ("chunks", "snapshot", "log")
    )
    progress = VersionedFolder(spark, f"{run_folder}/progress")
    stages = {
        "ingest": lambda: ingest_folder(spark, input_folder, chunks_folder, extractor),
        "index": lambda: save_snapshot(
            read_chunks(spark, chunks_folder), snapshot_folder, embedder
        ),
    }
    for name, run_stage in stages.items():
        checkpoint = progress.current()
        if name not in checkpoint.properties:
            progress.commit(checkpoint, [], {name: run_stage()})

    pending_questions = questions.join(
        read_log(spark, log_folder).select("query_id"), "query_id", "left_anti"
    )
    answers = ask_snapshot(
        pending_questions,
        snapshot_folder,
        k,
        embedder=embedder,
        answerer=answerer,
        log_folder=log_folder,
    )
    answer_counts = report("log", logged=answers.dropna(subset="answer").count())
    return read_log(spark, log_folder), {
        **progress.current().properties,
        "ask": answer_counts,
    }
