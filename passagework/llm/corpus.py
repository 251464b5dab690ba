"""Document table utilities: reliable row keys, and joins that preserve the input columns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from passagework.frames import MIN_TASK_BYTES, MaterializedFrame, measure
from passagework.joins import Lookup
from passagework.session import ship_package

MAX_BROADCAST_BYTES = 32 << 20
FIRST_SURROGATE_ID = 1 << 62
MAX_TASKS = 200_000

_BUCKETS_PER_TASK = 2


def save(rows: DataFrame, **aggregates: Column) -> MaterializedFrame:
    """Checkpoint ``rows``, collect its statistics, and release the upstream shuffle files."""
    return measure(rows, free_shuffles=True, **aggregates)


def build_lookup(table: MaterializedFrame, *key: str) -> Lookup:
    """Build a lookup from a table unique on ``key``: broadcast if small, else salt skewed keys."""
    return Lookup(table.rows, list(key), table.bytes <= MAX_BROADCAST_BYTES)


def choose_group_count(rows: DataFrame, size: int, max_group_size: int) -> int:
    """Return a group count for ``size`` that respects ``max_group_size`` and uses all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1, -(-size // max_group_size), min(4 * cores, 16 * size // MIN_TASK_BYTES)
    )


def group_by_bucket(rows: DataFrame, count: int, name: str = "bucket") -> GroupedData:
    """Group ``rows`` by bucket, scaling the number of partitions with the bucket ``count``."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(count, max(2 * cores, count // _BUCKETS_PER_TASK), MAX_TASKS)
    return rows.repartition(num_partitions, name).groupBy(name)


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``rows``."""
    existing_names, name = {name.lower() for name in rows.columns}, f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    struct_column = unused_column_name(rows, "fields")
    df = rows.withColumn(struct_column, struct)
    fields = df.schema[struct_column].dataType.names
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)


def null_safe_key(*values: Column) -> Column:
    """Combine ``values`` into a single join key in which null matches only null."""
    return F.to_json(F.array(*(value.cast("string") for value in values)))


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns, regardless of their types."""
    return F.xxhash64(*(column(name).cast("string") for name in rows.columns))


def join_as_struct(
    rows: DataFrame, key: Column, lookup: Lookup, name: str
) -> DataFrame:
    """Left join ``lookup`` on ``key``, adding the match as struct ``name`` (null if unmatched)."""
    left_df = rows.select(
        key.alias("key"), row_hash(rows).alias("salt"), F.struct("*").alias("row")
    )
    fields = [field for field in lookup.rows.columns if field not in lookup.key]
    right_df = lookup.rows.select(
        F.col(*lookup.key).alias("key"), F.struct(*fields).alias("facts")
    )
    joined_df = Lookup(right_df, ["key"], lookup.is_small).join(
        left_df, "left", F.col("salt")
    )
    return joined_df.select("row.*", F.col("facts").alias(name))


@dataclass(frozen=True)
class Corpus:
    """Documents with an added ``key`` column, shared only by rows with the same id and text.

    The key is the integer id. If the id is null, not an integer, or shared by different texts, the
    row gets a surrogate key of at least ``FIRST_SURROGATE_ID``, derived from a hash of its id and
    text. These rows therefore sort last.
    """

    rows: DataFrame
    key: str
    text: Column
    text_bytes: int
    has_repeated_ids: bool

    @classmethod
    def of(
        cls, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "Corpus":
        ship_package(docs.sparkSession)
        doc_id = column(id_column).try_cast("long")
        text = column(text_column)
        per_id_df = docs.groupBy(doc_id.alias("id")).agg(
            F.count("*").alias("rows"),
            F.sum(F.octet_length(text)).alias("size"),
            (F.min(F.xxhash64(text)) != F.max(F.xxhash64(text))).alias("is_shared"),
        )
        id_stats = save(
            per_id_df,
            size=F.sum("size"),
            most=F.max("rows"),
            shared=F.count_if("is_shared"),
        )
        key = unused_column_name(docs, "key")
        needs_surrogate = doc_id.isNull()
        if id_stats.facts["shared"]:
            conflicting_ids = save(
                id_stats.rows.filter("is_shared").select("id", "is_shared")
            )
            docs = join_as_struct(
                docs, doc_id, build_lookup(conflicting_ids, "id"), key
            )
            needs_surrogate |= F.col(key).isNotNull()
        surrogate_id = (
            F.shiftrightunsigned(F.xxhash64(column(id_column), text), 2)
            + FIRST_SURROGATE_ID
        )
        keyed_df = docs.withColumn(
            key, F.when(needs_surrogate, surrogate_id).otherwise(doc_id)
        )
        return cls(
            keyed_df,
            key,
            text,
            id_stats.facts["size"] or 0,
            (id_stats.facts["most"] or 0) > 1,
        )

    def texts(self) -> DataFrame:
        """Select only the key, as ``doc``, and ``text``."""
        return self.rows.select(F.col(self.key).alias("doc"), self.text.alias("text"))

    def map_texts(
        self, func: Callable, schema: str, only: MaterializedFrame | None = None
    ) -> DataFrame:
        """Run ``mapInArrow`` over ``texts()``, after an inner join with ``only`` if it is given.

        A task's shuffle output depends on which texts are batched together. Partitions are
        therefore sorted first, so that a retried task produces exactly the same output.
        """
        texts_df = self.texts()
        if only is not None:
            texts_df = build_lookup(only, "doc").join(texts_df, salt=F.xxhash64("text"))
        return texts_df.sortWithinPartitions("doc").mapInArrow(func, schema)

    def with_facts(self, annotations: MaterializedFrame) -> tuple[DataFrame, str]:
        """Join ``annotations`` on ``doc`` as a struct; return the result and the struct's name."""
        name = unused_column_name(self.rows, "facts")
        return (
            join_as_struct(
                self.rows, F.col(self.key), build_lookup(annotations, "doc"), name
            ),
            name,
        )
