"""Read and chunk listed report files in a single pass, without shuffling text.

The exception is a text file too large for one task. Its splits are cleaned in parallel, and
cumulative word counts determine the chunk boundaries, producing the same chunks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.frames import materialize
from passagework.functions import text as T
from passagework.joins import Lookup
from passagework.models.extractors import TEXT_LAYER_EXTRACTOR, Extractor
from passagework.operators.chunking import Chunking
from passagework.operators.extraction import assemble_documents, extract
from passagework.sources import files
from passagework.sources.files import Folder, Listing

_OUTCOME_COLUMNS = ["source", "pages", "error", "detail"]


def read_reports(
    folder: Folder,
    listing: Listing,
    extractors: Sequence[Extractor],
    chunking: Chunking,
) -> DataFrame:
    """Return one row per retained chunk, plus one status row per file with a null ``chunk``.

    Rows contain the chunk columns, ``error`` and ``detail`` from ``extract``, and any extra listing
    columns. Each file is routed to the first extractor whose suffix matches its name.
    """
    extra_columns = [
        name for name in listing.rows.columns if name not in ("path", "length", "fault")
    ]
    suffix_filters = [
        F.col("path").endswith(extractor.suffix) for extractor in extractors
    ]
    remaining_df, chunk_dfs = listing.rows, []
    for extractor, matches_suffix in zip(extractors, suffix_filters):
        if extractor is TEXT_LAYER_EXTRACTOR and listing.largest > files.PIECE_BYTES:
            is_large = matches_suffix & (
                F.coalesce("length", F.lit(0)) > files.PIECE_BYTES
            )
            splits_df = folder.fetch_pieces(
                remaining_df.filter(is_large), listing.tasks, b" \t\n\v\f\r"
            )
            chunk_dfs.append(
                _chunk_file_splits(
                    assemble_documents(extract(splits_df)), extra_columns, chunking
                )
            )
            remaining_df = remaining_df.filter(~is_large)
        is_assigned = matches_suffix | ~reduce(or_, suffix_filters)
        fetched_df = folder.fetch(
            remaining_df.filter(is_assigned), listing.tasks, extractor.suffix
        )
        chunk_dfs.append(
            _chunk_whole_files(
                assemble_documents(extract(fetched_df, extractor)),
                extra_columns,
                chunking,
            )
        )
        remaining_df = remaining_df.filter(~is_assigned)
    combined_df = reduce(DataFrame.unionByName, chunk_dfs)
    chunk = F.col("chunk")
    return (
        combined_df.withColumn(
            "chunk_length", F.when(chunk.isNotNull(), T.normalized_word_count(chunk))
        )
        .filter(chunk.isNull() | (F.col("chunk_length") > chunking.longer_than))
        .withColumnRenamed("pages", "pages_count")
    )


def _chunk_whole_files(
    documents_df: DataFrame, extra_columns: list[str], chunking: Chunking
) -> DataFrame:
    chunks = T.split_into_word_chunks(
        T.clean_text("text", chunking.date_pattern), chunking.size
    )
    entries = F.concat(F.array(F.lit(None)), F.coalesce(chunks, F.array()))
    exploded_df = documents_df.select(
        *extra_columns, *_OUTCOME_COLUMNS, F.posexplode(entries).alias("entry", "chunk")
    )
    chunk_index = F.when(F.col("entry") > 0, F.col("entry").cast("long") - 1)
    return exploded_df.withColumn("chunk_index", chunk_index).drop("entry")


def _chunk_file_splits(
    splits_df: DataFrame, extra_columns: list[str], chunking: Chunking
) -> DataFrame:
    # A word longer than a split leaves the next split empty, which is not an error.
    cleaned_columns = {"text": T.clean_text("text", chunking.date_pattern)}
    splits_df = materialize(
        splits_df.withColumns(cleaned_columns).replace("empty", None, "error")
    )
    file_window = Window.partitionBy("source")
    word_count = T.normalized_word_count("text")
    offsets = splits_df.select(
        *extra_columns, *_OUTCOME_COLUMNS, "piece", word_count.alias("words")
    ).withColumns(
        {
            "before": F.sum("words").over(file_window.orderBy("piece"))
            - F.col("words"),
            "worst": F.max(F.struct("error", "detail")).over(file_window),
            "pages": F.sum(F.col("pages") - 1).over(file_window) + 1,
        }
    )
    page_count = F.when(F.col("worst.error").isNull(), F.col("pages")).alias("pages")
    offsets = offsets.select(
        *extra_columns, "source", page_count, "worst.*", "piece", "before"
    )
    offsets = Lookup.of(offsets, ["source", "piece"])

    # Align chunk boundaries by padding the first chunk for the words it gets from earlier splits.
    padding = F.repeat(F.lit("x "), (F.col("before") % chunking.size).cast("int"))
    padded_chunks = F.posexplode(
        T.split_into_word_chunks(F.concat(padding, "text"), chunking.size)
    )
    unpadded_text = F.substr(
        "window", F.when(F.col("entry") == 0, F.length(padding) + 1).otherwise(1)
    )
    chunk_index = F.call_function("div", F.col("before"), F.lit(chunking.size)) + F.col(
        "entry"
    )
    fragments = F.sort_array(
        F.collect_list(F.struct("piece", unpadded_text.alias("words")))
    )
    chunks_df = (
        offsets.join(splits_df.select("source", "piece", "text"))
        .filter(F.col("error").isNull() & (F.col("text") != ""))
        .select(
            *extra_columns,
            *_OUTCOME_COLUMNS,
            "piece",
            "before",
            padded_chunks.alias("entry", "window")
        )
        .groupBy(*extra_columns, *_OUTCOME_COLUMNS, chunk_index.alias("chunk_index"))
        .agg(F.array_join(fragments["words"], " ").alias("chunk"))
    )
    status_df = offsets.rows.filter("piece = 0").select(
        *extra_columns, *_OUTCOME_COLUMNS
    )
    return chunks_df.unionByName(status_df, allowMissingColumns=True)
