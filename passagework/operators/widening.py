"""Context expansion of search hits to their surrounding passages.

Chunks are split by word count, so a hit often starts or ends in the middle of the sentence with the
answer. Small chunks still give the best retrieval quality, so adjacent chunks are fetched after the
search, for the top hits only. Overlapping or adjacent results are merged into one passage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework.joins import KeyedBatch
from passagework.operators.search import PASSAGE_COLUMNS
from passagework.schemas import CHUNK_KEY


def expand_hit_context(
    hits: DataFrame, chunks: DataFrame, neighbours: int = 1, key: str = "query_id"
) -> DataFrame:
    """Expand each query's ranked ``hits`` into passages with up to ``neighbours`` chunks per side.

    A passage is a contiguous range from ``first_chunk`` to ``last_chunk`` of a report, so a missing
    chunk ends it. It contains ``hit_count`` hits. The best one supplies its ``chunk_index``,
    ``score`` and ``distance`` and determines its ``rank``. ``chunk_text`` is the full passage text.

    If a chunk key has several texts, the best hit's text is used, falling back to the minimum. Each
    group in a task is bounded by one query's hits and their neighbours, regardless of report size.
    """
    if neighbours < 0:
        raise ValueError(f"neighbours must not be negative, not {neighbours}")
    offset = F.explode(F.sequence(F.lit(-neighbours), F.lit(neighbours))).alias("step")
    hit = F.struct("rank", "chunk_index", "chunk_text", "score", "distance")
    expanded = hits.select("*", offset).select(
        key,
        "source",
        F.try_add("chunk_index", "step").alias("chunk_index"),
        F.when(F.col("step") == 0, hit).alias("hit"),
    )
    per_chunk = expanded.dropna(subset="chunk_index").groupBy(key, *CHUNK_KEY)
    per_chunk = per_chunk.agg(F.min("hit").alias("hit"), F.count("hit").alias("hits"))
    chunk_batch = KeyedBatch.of(per_chunk, CHUNK_KEY)
    texts = chunk_batch.select_from(chunks.select(PASSAGE_COLUMNS)).groupBy(CHUNK_KEY)
    context_chunks = (
        chunk_batch.join_per_key(texts.agg(F.min("chunk_text").alias("text")), "left")
        .withColumn("text", F.coalesce("hit.chunk_text", "text"))
        .filter("text IS NOT NULL OR hits > 0")
    )

    # Gaps and islands: the index minus the row number is constant across consecutive chunks.
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(CHUNK_KEY))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_index", "text")))
    passages = (
        context_chunks.withColumn(
            "run", F.col("chunk_index").cast("decimal(20)") - row_number
        )
        .groupBy(key, "source", "run")
        .agg(
            F.min("hit").alias("best"),
            F.min("chunk_index").alias("first_chunk"),
            F.max("chunk_index").alias("last_chunk"),
            F.sum("hits").alias("hit_count"),
            F.array_join(sorted_chunks["text"], " ").alias("chunk_text"),
        )
        .filter("hit_count > 0")
    )
    rank = (
        F.row_number().over(Window.partitionBy(key).orderBy("best.rank")).alias("rank")
    )
    span_cols = "first_chunk", "last_chunk", "hit_count", "chunk_text"
    score_cols = "best.score", "best.distance"
    return passages.select(
        key, rank, "source", "best.chunk_index", *span_cols, *score_cols
    )
