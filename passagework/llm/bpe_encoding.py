"""Distributed BPE encoding of a corpus's distinct words, and decoding by vocabulary lookup.

Spark splits the texts into words, and each distinct word in the corpus is encoded once. Shuffling
one row per word occurrence would move several times the corpus size, so the texts are stored in
dictionary-encoded blocks: the block's distinct words, and a dictionary index (slot) per position.
Only the dictionaries are shuffled by word. Each bucket encodes its distinct words and joins the
token ids to the dictionary entries, and each block then reassembles the ids by position. A word
takes at most one entry per block, regardless of its frequency.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from passagework.frames import MaterializedFrame
from passagework.llm.arrays import (
    assign_buckets,
    flatten_lists,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    runs,
)
from passagework.llm.byte_bpe import ByteBpe
from passagework.llm.corpus import column, choose_group_count, row_hash, save
from passagework.llm.texts import Texts, to_binary_array, row_slices, to_struct_array
from passagework.schemas import BINARY, INT, STRING
from passagework.session import rebind_to_session, clone_session_with_conf

_BLOCKS_SCHEMA = "block long, size long, words binary, slots binary, rows binary"
_WORD_REQUESTS_SCHEMA = "bucket long, block long, slots array<int>, lengths array<int>, words array<tinyint>"
_ENCODED_WORDS_SCHEMA = (
    "block long, slots array<int>, counts array<int>, ids array<tinyint>"
)
_WORDS_PER_BATCH = 1 << 17


def encode(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_column: str = "text",
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``docs``, replacing the text column with ``token_ids``.

    The ids match the ``tokenizers`` library's output for the full text, without added special
    tokens, truncation or padding. Null or empty text produces no tokens. No id column is required,
    and every row is preserved, including duplicates.

    Texts of any length are processed in full, and empty input produces empty output. An output
    column replaces an input column of the same name; all other columns pass through.

    With ``packed``, the ids are binary: little-endian 32-bit integers, as training jobs read them.
    With ``round_trip``, the text column is kept and holds the result of ``decode``. Decoding runs
    in the task that reassembles the ids, so they are transferred between Spark and Python only once.
    """
    row_schema = docs.withColumn(text_column, F.lit(False)).schema
    fields = (
        F.lit(False) if name == text_column else column(name)
        for name in row_schema.names
    )
    row = F.struct(*fields).cast(row_schema.toNullable()).alias("row")
    # Sort deterministically so that a retried task produces the same blocks.
    sorted_df = docs.sortWithinPartitions(row_hash(docs))
    words_df = sorted_df.select(
        row, tokenizer.words(column(text_column)).alias("words")
    )
    blocks = _checkpoint_by_block(words_df.mapInArrow(_pack_blocks, _BLOCKS_SCHEMA))

    num_buckets = choose_group_count(docs, blocks.facts["words"] or 0, _WORDS_PER_BATCH)
    id_dtype = np.min_scalar_type(tokenizer.size - 1)
    encoded_words = save(
        blocks.rows.select("block", "words")
        .mapInArrow(
            lambda batches: _bucket_words(batches, num_buckets), _WORD_REQUESTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _encode_bucket(requests, tokenizer, id_dtype),
            _ENCODED_WORDS_SCHEMA,
        )
    )
    bucket_results = F.collect_list(F.struct("slots", "counts", "ids")).alias("answers")
    block_tokens_df = encoded_words.rows.groupBy("block").agg(bucket_results)
    joined_df = blocks.rows.drop("words").join(block_tokens_df, "block", "left")

    def build_output_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids in _unpack_blocks(batches, id_dtype):
            text = (
                _decode_pieces(ids, tokenizer.pieces())
                if round_trip
                else pa.repeat("", len(ids))
            )
            ids = _packed(ids) if packed else ids
            yield pa.record_batch({"row": rows, "ids": ids, "text": text})

    schema = StructType([words_df.schema["row"]]).add(
        "ids", BINARY if packed else ArrayType(INT)
    )
    encoded_df = joined_df.mapInArrow(build_output_batches, schema.add("text", STRING))
    row = F.col("row").withField(f"`{text_column}`", F.col("text"))
    encoded_df = encoded_df.select(
        row.withField("token_ids", F.col("ids")).alias("row")
    ).select("row.*")
    return encoded_df if round_trip else encoded_df.drop(text_column)


def decode(token_ids: Column, tokenizer: ByteBpe) -> Column:
    """Decode ``token_ids`` to text by looking them up in the broadcast vocabulary in each task.

    Special tokens are included. Null and unknown ids are skipped, a null list decodes to an empty
    string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocab = tokenizer.pieces()
        slices = row_slices(list_lengths(id_lists), 8 * _WORDS_PER_BATCH)
        return pa.concat_arrays(
            [_decode_pieces(id_lists[row_slice], vocab) for row_slice in slices]
        )

    return F.arrow_udf(decode_batch, "string")(token_ids)


def _decode_pieces(id_lists: pa.ListArray, vocab: pa.Table) -> pa.StringArray:
    vocab_indices = pc.index_in(id_lists.flatten(), vocab["id"])
    pieces = Texts.of(vocab["piece"].take(vocab_indices).combine_chunks())
    bounds = pieces.offsets[lengths_to_offsets(list_lengths(id_lists))].tolist()
    texts = (pieces.data[start:end] for start, end in zip(bounds, bounds[1:]))
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _packed(ids: pa.ListArray) -> pa.BinaryArray:
    return to_binary_array(
        flatten_lists(ids).astype("<u4"), 4 * lengths_to_offsets(list_lengths(ids))
    )


def _checkpoint_by_block(blocks_df: DataFrame) -> MaterializedFrame:
    """Checkpoint the blocks, partitioned by block so the final join does not reshuffle them."""
    # Disable AQE, because a checkpoint loses the partitioning of an adaptive plan.
    no_aqe_session = clone_session_with_conf(
        blocks_df.sparkSession, "spark.sql.adaptive.enabled", "false"
    )
    checkpointed = save(
        rebind_to_session(no_aqe_session, blocks_df).repartition("block"),
        words=F.sum("size"),
    )
    return replace(
        checkpointed, rows=rebind_to_session(blocks_df.sparkSession, checkpointed.rows)
    )


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch of rows into one dictionary-encoded block."""
    partition_id = TaskContext.get().partitionId()
    for batch_index, batch in enumerate(batches):
        dict_encoded = batch["words"].flatten().dictionary_encode()
        slots = np.asarray(dict_encoded.indices)
        # Give frequent words small indices and split them into byte planes to improve compression.
        frequency_order = np.argsort(-np.bincount(slots), kind="stable")
        slots = np.argsort(frequency_order).astype("<i4")[slots]
        block = {
            "block": partition_id << 32 | batch_index,
            "size": len(dict_encoded.dictionary),
            "words": _serialize_array(dict_encoded.dictionary.take(frequency_order)),
            "slots": _serialize_array(slots.view(np.uint8).reshape(-1, 4).T.ravel()),
            "rows": _serialize_array(
                to_struct_array(row=batch["row"], words=list_lengths(batch["words"]))
            ),
        }
        yield pa.RecordBatch.from_pylist([block])


def _bucket_words(
    batches: Iterable[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's dictionary into one row of words and slots per bucket."""
    for batch in batches:
        for block_id, serialized in zip(batch["block"], batch["words"]):
            words = _deserialize_array(serialized)
            texts = Texts.of(words)
            bucket_ids = assign_buckets(
                texts.hashes(texts.offsets[:-1], texts.offsets[1:]), num_buckets
            )
            slots = np.argsort(bucket_ids, kind="stable").astype(np.int32)
            starts, counts = runs(bucket_ids[slots])
            texts = Texts.of(words.take(slots))
            bucket_bytes = np.diff(texts.offsets[lengths_to_offsets(counts)])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[slots[starts]].astype(np.int64),
                    "block": pa.repeat(block_id, len(starts)),
                    "slots": to_list_array(slots, counts),
                    "lengths": to_list_array(
                        np.diff(texts.offsets).astype(np.int32), counts
                    ),
                    "words": to_list_array(
                        np.frombuffer(texts.data, np.int8), bucket_bytes
                    ),
                }
            )


def _encode_bucket(
    requests: pa.Table, tokenizer: ByteBpe, id_dtype: np.dtype
) -> pa.Table:
    """Encode a bucket's distinct words and return each block's ids, packed as ``id_dtype``."""
    words = to_binary_array(
        flatten_lists(requests["words"]),
        lengths_to_offsets(flatten_lists(requests["lengths"])),
    )
    words = words.view(pa.string()).dictionary_encode()
    ids = tokenizer.encode_words(words.dictionary).take(words.indices)
    token_counts = list_lengths(ids)
    words_per_block = list_lengths(requests["slots"])
    id_bytes = (
        np.diff(lengths_to_offsets(token_counts)[lengths_to_offsets(words_per_block)])
        * id_dtype.itemsize
    )
    return pa.table(
        {
            "block": requests["block"],
            "slots": requests["slots"],
            "counts": to_list_array(token_counts, words_per_block),
            "ids": to_list_array(
                flatten_lists(ids).astype(id_dtype).view(np.int8), id_bytes
            ),
        }
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], id_dtype: np.dtype
) -> Iterator[tuple[pa.StructArray, pa.ListArray]]:
    """Yield batches of rows with their token ids reassembled in word order."""
    for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        encoded_words = block["answers"].flatten()
        ids = flatten_lists(encoded_words.field("ids")).view(id_dtype).astype(np.int32)
        ids_by_slot = to_list_array(ids, flatten_lists(encoded_words.field("counts")))
        ids_by_slot = ids_by_slot.take(
            np.argsort(flatten_lists(encoded_words.field("slots")))
        )

        byte_planes = np.asarray(_deserialize_array(block["slots"][0])).reshape(4, -1)
        rows = _deserialize_array(block["rows"][0])
        word_counts = np.asarray(rows.field("words"))
        word_offsets = lengths_to_offsets(word_counts)
        for row_slice in row_slices(word_counts, _WORDS_PER_BATCH):
            slots = (
                byte_planes[
                    :, word_offsets[row_slice.start] : word_offsets[row_slice.stop]
                ]
                .T.ravel()
                .view("<i4")
            )
            ordered_ids = ids_by_slot.take(slots)
            token_counts = np.diff(
                np.asarray(ordered_ids.offsets)[
                    lengths_to_offsets(word_counts[row_slice])
                ]
            )
            yield rows.field("row")[row_slice], to_list_array(
                ordered_ids.flatten(), token_counts
            )


def _serialize_array(values: pa.Array | np.ndarray) -> bytes:
    batch = pa.record_batch({"values": values})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_array(serialized: pa.BinaryScalar) -> pa.Array:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        serialized.as_buffer(), options=options
    ).read_next_batch()["values"]
