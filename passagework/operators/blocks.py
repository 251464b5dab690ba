"""Block join of question vectors and stored vectors for scoring by matrix multiplication.

Question-vector pairs are never materialised as input rows. A kernel scores two blocks at a time and
returns only the results it needs. There are three join strategies:

* Broadcast: small question sets are broadcast, in several slices if necessary, and the store is
  scanned without a shuffle. Each task merges its results incrementally and emits them once.
* Cross join: larger question sets are never collected to the driver. Both sides are materialised
  once as bounded-size blocks, and each store partition is joined with each question block. Results
  are merged in the same way.
* Grouped tiles: if a large question set searches only one or two groups per question, both sides
  are shuffled into tiles within each group. Large groups are split into many blocks, and salting
  spreads duplicate rows across them.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from passagework import linalg
from passagework.frames import (
    MAX_BROADCAST_BYTES,
    MaterializedFrame,
    is_one_of,
    materialize,
    measure,
    with_salt,
)
from passagework.joins import Lookup
from passagework.operators.encodings import PackedVectors, Vectors
from passagework.session import limit_batch_bytes, ship_package

_MAX_TASKS = 200_000
_QUESTION_BLOCK_BYTES = 32 << 20
_MIN_STORED_BLOCK_BYTES = 6 << 20
# Shuffling by group replicates a question's vector once for each of its groups.
_MAX_SHUFFLED_GROUPS = 2


@dataclass(frozen=True)
class JoinLimits:
    """Maximum bytes per broadcast, average rows on each side of a tile, and maximum store scans.

    ``driver_bytes`` caps the total size collected to the driver across all broadcasts of one join.
    """

    broadcast_bytes: int = MAX_BROADCAST_BYTES
    tile_questions: int = 4096
    tile_rows: int = 8192
    scans: int = 8
    driver_bytes: int = MAX_BROADCAST_BYTES

    def call_for_tiles(self, asked: MaterializedFrame) -> bool:
        return asked.bytes > min(self.scans * self.broadcast_bytes, self.driver_bytes)


DEFAULT_LIMITS = JoinLimits()


@dataclass
class Block:
    """A batch of rows and the row-aligned matrix of their vectors."""

    rows: pa.Table
    vectors: np.ndarray

    def __len__(self) -> int:
        return len(self.vectors)

    def take(self, indices: np.ndarray) -> "Block":
        return Block(self.rows.take(indices), self.vectors[indices])

    @cached_property
    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The deduplicated vectors and each row's index into them."""
        seen = {}
        inverse_indices = np.array(
            [seen.setdefault(vector.tobytes(), len(seen)) for vector in self.vectors]
        )
        return (
            self.vectors[np.unique(inverse_indices, return_index=True)[1]],
            inverse_indices,
        )


@dataclass(frozen=True)
class BlockJoin:
    """Applies ``kernel`` to blocks, covering each valid (question, stored row) pair exactly once.

    ``schema`` is the kernel's output schema, and ``encoding`` is the store's vector encoding.
    ``within`` is an optional join key that restricts each question to rows with the same value.
    On the question side, that column may also be an array of distinct keys. ``merge`` combines
    partial kernel results into what a single call on all their rows would have returned.
    """

    kernel: Callable[[Block, Block], pa.Table]
    schema: StructType
    encoding: Vectors
    within: str | None = None
    limits: JoinLimits = DEFAULT_LIMITS
    merge: Callable[[pa.Table], pa.Table] | None = None

    def prepare(self, questions_df: DataFrame) -> MaterializedFrame:
        """Filter questions by vector dimension, then materialise and measure them for ``run``."""
        join_key = self.within
        if join_key and not isinstance(
            questions_df.schema[join_key].dataType, ArrayType
        ):
            questions_df = questions_df.dropna(subset=join_key).withColumn(
                join_key, F.array(join_key)
            )
        return measure(questions_df.filter(Vectors(self.encoding.width).fits()))

    def run(self, asked: MaterializedFrame, store: DataFrame) -> DataFrame:
        ship_package(store.sparkSession)
        for df in asked.rows, store:
            limit_batch_bytes(df.sparkSession)
        if asked.count == 0:
            return store.sparkSession.createDataFrame([], self.schema).limit(0)
        if self.limits.call_for_tiles(asked):
            strategy = (
                self._tile_by_group if self._has_few_groups(asked) else self._cross
            )
            return strategy(asked, store)
        num_slices = math.ceil(asked.bytes / self.limits.broadcast_bytes)
        slices = (
            asked.rows.filter(_turn(num_slices) == slice_id).toArrow()
            for slice_id in range(num_slices)
        )
        return reduce(
            DataFrame.union,
            (self._scan(table, store) for table in slices if len(table)),
        )

    def _has_few_groups(self, asked: MaterializedFrame) -> bool:
        if not self.within:
            return False
        (total_keys,) = asked.rows.agg(F.sum(F.array_size(self.within))).first()
        return (total_keys or 0) <= _MAX_SHUFFLED_GROUPS * asked.count

    def _scan(self, questions: pa.Table, store: DataFrame) -> DataFrame:
        join_key = self.within
        question_block = Block(
            *Vectors(self.encoding.width).usable(questions.combine_chunks())
        )
        question_indices_by_key = self._askers(question_block)
        broadcast = store.sparkSession.sparkContext.broadcast(
            (question_block, question_indices_by_key)
        )
        if join_key:
            store = store.filter(is_one_of(join_key, question_indices_by_key))

        def iter_block_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[Block, Block]]:
            for batch in batches:
                store_block = Block(*self.encoding.usable(pa.table(batch)))
                yield from self._meetings(*broadcast.value, store_block)

        valid_df = store.filter(self.encoding.fits())
        return valid_df.mapInArrow(
            lambda batches: self._results(iter_block_pairs(batches)), self.schema
        )

    def _cross(self, asked: MaterializedFrame, store: DataFrame) -> DataFrame:
        """Cross join materialised blocks, reading them in place without writing out the pairs."""
        packed_encoding = PackedVectors(self.encoding.width)
        store_encoding = (
            self.encoding
            if isinstance(self.encoding, PackedVectors)
            else packed_encoding
        )
        filtered_store_df = store.dropna(subset=self.within) if self.within else store
        store_blocks_df = materialize(
            _build_store_blocks(filtered_store_df, self.limits.tile_rows, self.encoding)
        )
        parallelism = store.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil(asked.count / self.limits.tile_questions),
            math.ceil(asked.bytes / _QUESTION_BLOCK_BYTES),
            parallelism // max(1, store_blocks_df.rdd.getNumPartitions()),
        )
        question_blocks_df = materialize(
            _build_question_blocks(asked.rows, num_blocks, packed_encoding)
        )

        def iter_block_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[Block, Block]]:
            question_cache = {}
            for store_bytes, block_id, question_bytes in (
                pair for batch in batches for pair in zip(*batch.columns)
            ):
                if question_bytes.is_valid:
                    question_block = Block(
                        *packed_encoding.usable(_deserialize_block(question_bytes))
                    )
                    question_cache[block_id.as_py()] = question_block, self._askers(
                        question_block
                    )
                store_block = Block(
                    *store_encoding.usable(_deserialize_block(store_bytes))
                )
                yield from self._meetings(
                    *question_cache[block_id.as_py()], store_block
                )

        # Without the hint, Spark underestimates the size from the low row counts and broadcasts.
        pairs_df = store_blocks_df.crossJoin(
            question_blocks_df.hint("shuffle_replicate_nl")
        )
        # Each task reads one store partition in order, so only its first row needs the questions.
        pairs_df = pairs_df.select(
            "stored", "_turn", F.expr("if(is_first, asked, null) AS asked")
        )
        return pairs_df.mapInArrow(
            lambda batches: self._results(iter_block_pairs(batches)), self.schema
        )

    def _tile_by_group(self, asked: MaterializedFrame, store: DataFrame) -> DataFrame:
        """Join each group on a tile grid sized to its row counts. Most need only one small tile."""
        join_key, limits = self.within, self.limits
        packed_encoding, (store_encoding, packed_store_df) = PackedVectors(
            self.encoding.width
        ), self._packed(store)

        def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            blocks = Block(*packed_encoding.usable(left)), Block(
                *store_encoding.usable(right)
            )
            return self.kernel(*blocks) if all(blocks) else pa.table({})

        question_counts_df = (
            asked.rows.select(F.explode(join_key).alias(join_key))
            .groupBy(join_key)
            .count()
        )
        # Count rows in the original store, before packing, to avoid reading the vectors.
        store_counts_df = store.groupBy(join_key).agg(F.count("*").alias("stored"))
        grid_sizes = measure(
            question_counts_df.join(store_counts_df, join_key)
            .withColumn("_across", F.ceil(F.col("count") / limits.tile_questions))
            .withColumn("_down", F.ceil(F.col("stored") / limits.tile_rows)),
            moved=F.sum(
                F.col("count") * F.col("_down") + F.col("stored") * F.col("_across")
            ),
        )
        parallelism = store.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(parallelism, (grid_sizes.facts["moved"] or 0) // limits.tile_rows),
            _MAX_TASKS,
        )
        tile_keys = [join_key, "_across", "_down"]
        grid_lookup = Lookup(
            grid_sizes.rows.select(tile_keys),
            [join_key],
            grid_sizes.bytes <= limits.broadcast_bytes,
        )
        questions_df, packed_store_df = (
            with_salt(df, "_draw")
            for df in (packed_encoding.pack(asked.rows), packed_store_df)
        )
        questions_df = questions_df.withColumn(join_key, F.explode(join_key))
        left, right = (
            df.repartition(num_partitions, *tile_keys).groupBy(tile_keys)
            for df in _place(
                grid_lookup.join(questions_df), grid_lookup.join(packed_store_df)
            )
        )
        return left.cogroup(right).applyInArrow(score_tile, self.schema)

    def _packed(self, store: DataFrame) -> tuple[PackedVectors, DataFrame]:
        if isinstance(self.encoding, PackedVectors):
            return self.encoding, store
        packed_encoding = PackedVectors(self.encoding.width)
        return packed_encoding, packed_encoding.pack(store, self.encoding)

    def _askers(self, asked: Block) -> dict | None:
        return _positions_by_item(asked.rows[self.within]) if self.within else None

    def _meetings(
        self, asked: Block, question_indices_by_key: dict | None, store_block: Block
    ) -> Iterator[tuple[Block, Block]]:
        if self.within:
            for key, store_indices in _positions_by_value(
                store_block.rows[self.within]
            ).items():
                if key in question_indices_by_key:
                    yield asked.take(question_indices_by_key[key]), store_block.take(
                        store_indices
                    )
        elif len(asked) and len(store_block):
            yield asked, store_block

    def _results(
        self, block_pairs: Iterator[tuple[Block, Block]]
    ) -> Iterator[pa.RecordBatch]:
        def merge_results(results: list[pa.Table]) -> pa.Table:
            combined = pa.concat_tables(results).combine_chunks()
            return self.merge(combined) if len(results) > 1 else combined

        results, num_pending_rows = [], 0
        for result in starmap(
            self.kernel, block_pairs if self.merge else _split_block_pairs(block_pairs)
        ):
            if not self.merge:
                yield from result.combine_chunks().to_batches()
                continue
            results.append(result)
            num_pending_rows += len(result)
            if num_pending_rows > 3 * len(results[0]):
                results, num_pending_rows = [merge_results(results)], 0
        if results:
            yield from merge_results(results).to_batches()
        # Workers are reused across tasks and would otherwise hold on to this memory while idle.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()


def _turn(num_buckets: int) -> Column:
    """Hash each row to a bucket ID, which is stable because the questions are checkpointed."""
    return F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_buckets)).cast(
        "int"
    )


def _build_question_blocks(
    questions_df: DataFrame, num_blocks: int, packed_encoding: PackedVectors
) -> DataFrame:
    """Serialise the questions into at most ``num_blocks`` rows, each in its own partition."""

    def build_block(table: pa.Table) -> pa.Table:
        question_bytes = _serialize_block(table.drop_columns("_turn"))
        return pa.table({"_turn": table["_turn"][:1], "asked": question_bytes})

    partitioned_df = packed_encoding.pack(
        questions_df.withColumn("_turn", _turn(num_blocks))
    ).repartitionById(num_blocks, "_turn")
    return partitioned_df.groupBy("_turn").applyInArrow(
        build_block, "_turn int, asked binary"
    )


def _build_store_blocks(
    store: DataFrame, max_rows: int, source_encoding: Vectors
) -> DataFrame:
    """Pack and serialise the store in one step, one row per block of up to ``max_rows`` rows."""
    packed_encoding = PackedVectors(source_encoding.width)
    is_packed = isinstance(source_encoding, PackedVectors)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = map(pa.table, batches)
        if not is_packed:
            tables = starmap(
                packed_encoding.attached, map(source_encoding.usable, tables)
            )
        for index, table in enumerate(_rebatch_tables(tables, max_rows)):
            yield pa.record_batch(
                {"stored": _serialize_block(table), "is_first": [index == 0]}
            )

    valid_df = store if is_packed else store.filter(source_encoding.fits())
    return valid_df.mapInArrow(build_blocks, "stored binary, is_first boolean")


def _rebatch_tables(tables: Iterator[pa.Table], max_rows: int) -> Iterator[pa.Table]:
    """Concatenate small tables and yield batches of at most ``max_rows`` rows."""
    for table in tables:
        buffer, buffered_bytes = [table], table.nbytes
        while (
            buffered_bytes < _MIN_STORED_BLOCK_BYTES
            and (next_table := next(tables, None)) is not None
        ):
            buffer.append(next_table)
            buffered_bytes += next_table.nbytes
        combined = pa.concat_tables(buffer).combine_chunks()
        yield from (
            combined.slice(start, max_rows)
            for start in range(0, len(combined), max_rows)
        )


def _serialize_block(table: pa.Table) -> pa.Array:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    data = sink.getvalue()
    offsets = pa.py_buffer(np.array([0, len(data)], np.int32))
    return pa.Array.from_buffers(pa.binary(), 1, [None, offsets, data])


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(block.as_buffer()).read_all()


def _split_block_pairs(
    block_pairs: Iterator[tuple[Block, Block]],
) -> Iterator[tuple[Block, Block]]:
    """Split question blocks so that kernel output fits in memory even if it includes every pair."""
    for question_block, store_block in block_pairs:
        for row_slice in linalg.iter_row_blocks(len(question_block), len(store_block)):
            yield Block(
                question_block.rows[row_slice], question_block.vectors[row_slice]
            ), store_block


def _place(questions_df: DataFrame, store_df: DataFrame) -> Iterator[DataFrame]:
    """Assign each row to a block by its salt, and replicate it across the other side's blocks."""
    for df, own_axis, other_axis in (questions_df, "_across", "_down"), (
        store_df,
        "_down",
        "_across",
    ):
        other_block_ids = F.sequence(F.lit(0).cast("long"), F.col(other_axis) - 1)
        assigned_df = df.withColumn(own_axis, F.pmod("_draw", F.col(own_axis))).drop(
            "_draw"
        )
        yield assigned_df.withColumn(other_axis, F.explode(other_block_ids))


def _positions_by_value(column: pa.ChunkedArray) -> dict:
    encoded = column.combine_chunks().dictionary_encode()
    _, order, starts = linalg.runs(encoded.indices.to_numpy())
    return dict(zip(encoded.dictionary.to_pylist(), np.split(order, starts[1:])))


def _positions_by_item(lists: pa.ChunkedArray) -> dict:
    parent_indices = pc.list_parent_indices(lists.combine_chunks()).to_numpy()
    return {
        item: parent_indices[indices]
        for item, indices in _positions_by_value(pc.list_flatten(lists)).items()
    }
