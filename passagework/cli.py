"""The command line: ``python -m passagework <command> --help``."""

import argparse
import logging
from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from passagework.frames import create_literal_df
from passagework.functions import records
from passagework.indexes.bounded import BoundedIndex
from passagework.indexes.cells import CellIndex
from passagework.indexes.live import LiveIndex
from passagework.indexes.postings import KeywordIndex
from passagework.indexes.quantized import QuantizedIndex
from passagework.indexes.tuning import tune as tune_effort
from passagework.models.calls import IN_PROCESS_POLICY, RATE_LIMITED_POLICY, CallPolicy
from passagework.models.embedders import create_embedder
from passagework.models.extractors import (
    TEXT_LAYER_EXTRACTOR,
    Extractor,
    make_pdf_extractor,
)
from passagework.models.generators import generator_named
from passagework.models.pacing import AdaptivePolicy
from passagework.operators.answering import Answerer
from passagework.operators.chunking import DEFAULT_CHUNKING, Chunking
from passagework.operators.embedding import embed
from passagework.operators.monitoring import aggregate_quality_metrics
from passagework.operators.quality import GATE_PROFILES
from passagework.operators.search import PASSAGE_COLUMNS
from passagework.operators.store_audits import profile_embeddings
from passagework.plans import asking, indexing
from passagework.plans.counts import report
from passagework.plans.end_to_end import answer_from_files
from passagework.plans.ingest import ingest_folder, retry_unreadable
from passagework.plans.log_loading import load_log_files
from passagework.plans.standing import StandingAnswers
from passagework.plans.syncing import FolderSync
from passagework.schemas import SNAPSHOT_EMBEDDING_DIM, STORE_EMBEDDING_DIM
from passagework.session import build_session
from passagework.sources.discovery import Sharding
from passagework.sources.json_lines import read_lines
from passagework.sources.log_files import validate_log
from passagework.sources.vector_store import VectorStore
from passagework.streaming.batches import Schedule
from passagework.streaming.ingest import index_arriving_files

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_INDEX_TYPES = {"near": LiveIndex, "exact": BoundedIndex, "codes": QuantizedIndex}


def main(argv: list[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("passagework").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Turn a folder of reports into chunk files."""
    ingest_folder(
        spark, args.reports, args.chunks, _build_extractor(args), _build_chunking(args)
    )


def retry(spark: SparkSession, args: Arguments) -> None:
    """Ingest the reports that an earlier run could not open or read."""
    retry_unreadable(
        spark, args.reports, args.chunks, _build_extractor(args), _build_chunking(args)
    )


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Embed chunk files into a snapshot."""
    model = create_embedder(args.embedder, args.width)
    gate = GATE_PROFILES[args.gate]
    indexing.build_snapshot(
        spark, args.chunks, args.snapshot, model, _build_call_policy(args), gate
    )


def index(spark: SparkSession, args: Arguments) -> None:
    """Embed the new chunks in chunk files into the vector table."""
    model = create_embedder(args.embedder, args.width)
    gate = GATE_PROFILES[args.gate]
    indexing.build_store(
        spark,
        args.chunks,
        _open_store(spark, args),
        model,
        _build_call_policy(args),
        gate,
    )


def cells(spark: SparkSession, args: Arguments) -> None:
    """Build an index of the vector table, so that a search need not read all of it."""
    store = _open_store(spark, args)
    rows = store.read().select(*PASSAGE_COLUMNS, "embedding")
    if args.extend:
        CellIndex(spark, args.index).add(rows)
    else:
        CellIndex.build(rows, args.index, store.embedder().width)


def rebuild(spark: SparkSession, args: Arguments) -> None:
    """Fit new cells to an index whose rows have drifted, keeping its inserts and deletes."""
    LiveIndex(spark, args.index).rebuild()


def tune(spark: SparkSession, args: Arguments) -> None:
    """Find how many cells typical questions must read for a recall, and make that the default."""
    model = _open_store(spark, args).embedder()
    typical = embed(
        _load_questions(spark, args),
        "question",
        model,
        _build_call_policy(args),
        "double",
    )
    saved = LiveIndex(spark, args.index)
    tuning = tune_effort(saved, typical, args.k, args.recall)
    report("tune", cells=saved.cell_count, n_probe=tuning.n_probe)
    tuning.curve.filter(f"n_probe <= {tuning.n_probe}").orderBy(
        "n_probe", ascending=False
    ).show()


def sync(spark: SparkSession, args: Arguments) -> None:
    """Bring the vector table in line with a folder's new, revised, moved and deleted reports."""
    FolderSync(
        _open_store(spark, args),
        create_embedder(args.embedder, args.width),
        _build_extractor(args),
        gate=GATE_PROFILES[args.gate],
        policy=_build_call_policy(args),
        max_deleted=args.max_deleted,
    ).run(spark, args.reports, args.reread)


def keywords(spark: SparkSession, args: Arguments) -> None:
    """Build a keyword index of the vector table's texts, or bring it up to date."""
    saved = KeywordIndex(spark, args.index)
    report("keywords", **asdict(saved.update(_open_store(spark, args).read())))
    if args.merge:
        saved.merge_segments()


def find(spark: SparkSession, args: Arguments) -> None:
    """Show the passages of a keyword index that match some words best."""
    asked = [{"query_id": 1, "question": " ".join(args.words)}]
    questions = create_literal_df(spark, asked, "query_id bigint, question string")
    hits = KeywordIndex(spark, args.index).search(questions, args.k)
    hits.select("rank", "score", *PASSAGE_COLUMNS).orderBy("rank").show(
        args.k, truncate=80
    )


def watch(spark: SparkSession, args: Arguments) -> None:
    """Index reports as they appear in a folder."""
    index_arriving_files(
        spark,
        args.reports,
        args.store,
        Schedule(args.checkpoint, args.interval),
        create_embedder(args.embedder, args.width),
        extractor=_build_extractor(args),
        gate=GATE_PROFILES[args.gate],
        policy=_build_call_policy(args),
        sharding=Sharding(args.shards, args.depth),
    ).awaitTermination()


def ask(spark: SparkSession, args: Arguments) -> None:
    """Answer questions from a snapshot or from the vector table."""
    if args.questions and not (args.output or args.log):
        raise SystemExit("a table of questions needs --output or --log")
    options = {
        "answerer": _build_answerer(args),
        "policy": _build_call_policy(args),
        "log_folder": args.log,
    }
    if args.k is not None:
        options["k"] = args.k
    if args.index and not args.store:
        raise SystemExit("an index needs the --store that it was built from")
    if args.reports and not args.index:
        raise SystemExit("--reports restricts an --index")
    if args.index:
        options["index"] = _INDEX_TYPES[args.search](spark, args.index)
    if args.reports:
        options["index"] = options["index"].restricted_to(
            spark.read.parquet(args.reports)
        )
    options["neighbours"] = args.neighbours
    if args.snapshot:
        answers = asking.ask_snapshot(
            _load_questions(spark, args), args.snapshot, **options
        )
    else:
        answers = asking.ask_store(
            _load_questions(spark, args), _open_store(spark, args), **options
        )
    if args.output:
        answers.write.parquet(args.output)
    if args.question:
        for row in answers.orderBy("query_id").take(len(args.question)):
            print(
                row.report,
                f"(failed: {row.error})" if row.error else "",
                sep="",
                end="\n\n",
            )


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Answer new standing questions, and again those whose evidence in the store has changed."""
    store = _open_store(spark, args)
    model = store.embedder()
    standing = StandingAnswers(spark, args.answers, width=model.width)
    if args.questions:
        new = _load_questions(spark, args).join(
            standing.table.read(), "query_id", "left_anti"
        )
        standing.add(embed(new, "question", model, _build_call_policy(args), "double"))
    standing.refresh(store.read_for(model), _build_answerer(args))


def run(spark: SparkSession, args: Arguments) -> None:
    """Ingest, index and answer in one job that resumes when started again."""
    answer_from_files(
        _load_questions(spark, args),
        args.reports,
        args.run_folder,
        create_embedder(args.embedder, args.width),
        _build_extractor(args),
        Answerer(generator_named(args.generator)),
    )


def profile(spark: SparkSession, args: Arguments) -> None:
    """Show the vector table's widths and broken vectors."""
    profile_embeddings(_open_store(spark, args).read()).orderBy("width").show(
        truncate=False
    )


def load_log(spark: SparkSession, args: Arguments) -> None:
    """Load log files into a table with one row per hit."""
    load_log_files(spark, args.log, args.hit_table)


def quality(spark: SparkSession, args: Arguments) -> None:
    """Show retrieval quality for the latest days in a folder of log files."""
    daily = aggregate_quality_metrics(
        validate_log(read_lines(spark, args.log)).good, records.day()
    )
    daily.orderBy("day", ascending=False).show(args.days, truncate=False)


def _build_chunking(args: Arguments) -> Chunking:
    return Chunking(args.chunk_size, args.chunk_size // 2)


def _build_extractor(args: Arguments) -> Extractor:
    return (
        make_pdf_extractor(args.pdf_parser)
        if args.format == "pdf"
        else TEXT_LAYER_EXTRACTOR
    )


def _build_call_policy(args: Arguments) -> CallPolicy:
    if args.adaptive:
        return AdaptivePolicy(max_callers=args.callers or 1)
    return (
        replace(RATE_LIMITED_POLICY, max_callers=args.callers)
        if args.callers
        else IN_PROCESS_POLICY
    )


def _build_answerer(args: Arguments) -> Answerer:
    policy = replace(
        _build_call_policy(args), rows_per_commit=Answerer.policy.rows_per_commit
    )
    return Answerer(generator_named(args.generator), policy=policy)


def _open_store(spark: SparkSession, args: Arguments) -> VectorStore:
    return VectorStore.open(spark, args.store, args.table)


def _load_questions(spark: SparkSession, args: Arguments) -> DataFrame:
    fields = "query_id bigint, question string"
    if args.questions:
        return spark.read.schema(fields).parquet(args.questions)
    typed = [
        {"query_id": n, "question": text} for n, text in enumerate(args.question, 1)
    ]
    return create_literal_df(spark, typed, fields)


def _build_parser() -> Parser:
    parser = Parser(prog="passagework")
    parser.add_argument(
        "--master", help="Spark master URL; by default the one configured"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *folders: str) -> Parser:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(run=action)
        for folder in folders:
            options.add_argument(folder, help="a folder")
        return options

    for action in (ingest, retry):
        options = command(action, "reports", "chunks")
        options.add_argument(
            "--chunk-size", type=int, default=DEFAULT_CHUNKING.size, help="words"
        )
        _add_format_options(options)

    _add_indexing_options(
        command(snapshot, "chunks", "snapshot"), SNAPSHOT_EMBEDDING_DIM, "local"
    )

    options = command(index, "chunks", "store")
    _add_indexing_options(options, STORE_EMBEDDING_DIM, "cloud")
    _add_table_option(options)

    options = command(cells, "store", "index")
    options.add_argument(
        "--extend", action="store_true", help="only add the table's new chunks"
    )
    _add_table_option(options)

    command(rebuild, "index")

    options = command(tune, "store", "index", "questions")
    options.add_argument("-k", type=int, default=5, help="hits per question")
    options.add_argument(
        "--recall", type=float, default=0.95, help="share of true hits to find"
    )
    _add_concurrency_options(options)
    _add_table_option(options)

    options = command(sync, "reports", "store")
    options.add_argument(
        "--reread", action="store_true", help="take every file for revised"
    )
    options.add_argument(
        "--max-deleted",
        type=float,
        default=FolderSync.max_deleted,
        help="stop if a greater share of the known reports is gone",
    )
    _add_indexing_options(options, STORE_EMBEDDING_DIM, "local")
    _add_format_options(options)
    _add_table_option(options)

    options = command(keywords, "store", "index")
    options.add_argument(
        "--merge", action="store_true", help="then rewrite it as one segment"
    )
    _add_table_option(options)

    options = command(find, "index")
    options.add_argument("words", nargs="+")
    options.add_argument("-k", type=int, default=10, help="passages to show")

    options = command(watch, "reports", "store", "checkpoint")
    options.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up and stop'
    )
    options.add_argument(
        "--shards", type=int, default=Sharding.shards, help="tasks that list"
    )
    options.add_argument(
        "--depth", type=int, default=Sharding.depth, help="where folders fan out"
    )
    _add_indexing_options(options, STORE_EMBEDDING_DIM, "local")
    _add_format_options(options)

    options = command(ask)
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--snapshot", help="folder of a snapshot")
    source.add_argument("--store", help="folder of a vector table")
    options.add_argument(
        "--index", help="folder of an index of the store, to search in its place"
    )
    options.add_argument(
        "--search",
        choices=_INDEX_TYPES,
        default="near",
        help="what to read of the index: near cells, all that can hold a hit, or near cells' codes",
    )
    options.add_argument(
        "-k", type=int, help="hits per question: 10 in a snapshot, 5 in a table"
    )
    options.add_argument(
        "--reports", help="Parquet table of each source that hits may come from"
    )
    options.add_argument(
        "--neighbours", type=int, default=0, help="chunks shown around each hit"
    )
    options.add_argument("--log", help="folder of the query log to append to")
    options.add_argument("--output", help="new folder for the answers, as Parquet")
    _add_concurrency_options(options)
    _add_table_option(options)
    _add_question_options(options)

    options = command(refresh, "store", "answers")
    options.add_argument(
        "--questions", help="Parquet table of query_id and question, to add"
    )
    _add_generator_option(options)
    _add_concurrency_options(options)
    _add_table_option(options)

    options = command(run, "reports", "run_folder")
    _add_embedder_options(options, SNAPSHOT_EMBEDDING_DIM)
    _add_format_options(options)
    _add_question_options(options)

    _add_table_option(command(profile, "store"))
    command(load_log, "log", "hit_table")
    command(quality, "log").add_argument("--days", type=int, default=31)
    return parser


def _add_format_options(options: Parser) -> None:
    options.add_argument(
        "--format", choices=["pdf", "txt"], default="pdf", help="default: pdf"
    )
    options.add_argument(
        "--pdf-parser",
        choices=["pdfplumber", "simple"],
        default="pdfplumber",
        help="default: pdfplumber; simple needs no library, and reads only plain one-column files",
    )


def _add_table_option(options: Parser) -> None:
    options.add_argument(
        "--table", help="namespace.table, if the store is kept in the catalog"
    )


def _add_embedder_options(options: Parser, width: int) -> None:
    choices = "hashing, sentence:<model>, onnx:<folder> or genai:<model>"
    options.add_argument("--embedder", default="hashing", help=choices)
    options.add_argument(
        "--width", type=int, default=width, help="values in the model's vectors"
    )


def _add_indexing_options(options: Parser, width: int, gate: str) -> None:
    _add_embedder_options(options, width)
    options.add_argument(
        "--gate", choices=GATE_PROFILES, default=gate, help=f"default: {gate}"
    )
    _add_concurrency_options(options)


def _add_concurrency_options(options: Parser) -> None:
    options.add_argument(
        "--callers", type=int, help="pace and retry calls, from this many tasks"
    )
    options.add_argument(
        "--adaptive", action="store_true", help="learn the pace from refusals"
    )


def _add_question_options(options: Parser) -> None:
    asked = options.add_mutually_exclusive_group(required=True)
    asked.add_argument("--question", action="append", help="may be given several times")
    asked.add_argument("--questions", help="Parquet table of query_id and question")
    _add_generator_option(options)


def _add_generator_option(options: Parser) -> None:
    options.add_argument(
        "--generator", default="quote", help="quote, ollama:<model> or genai:<model>"
    )
