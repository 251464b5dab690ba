"""General DataFrame helpers: checkpointing, size estimation and salting."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from passagework.session import get_shared_folder
from passagework.sources.filesystem import escape_glob

MAX_BROADCAST_BYTES = 64 << 20

# The minimum input size that justifies a task, and the target input size per task.
MIN_TASK_BYTES = 256 << 10
_TASK_BYTES = 32 << 20


def materialize(rows: DataFrame, *, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss.

    If ``free_shuffles`` is set, delete upstream shuffle files immediately to free disk space
    instead of waiting for garbage collection.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if free_shuffles:
        rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count, measured size and any requested aggregates."""

    rows: DataFrame
    count: int
    bytes: int
    facts: dict

    def for_join(self, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it fits within ``max_bytes``."""
        return F.broadcast(self.rows) if self.bytes <= max_bytes else self.rows

    @property
    def tasks(self) -> int:
        """The target number of tasks for this data size."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            1, min(cores, self.bytes // MIN_TASK_BYTES), self.bytes // _TASK_BYTES
        )

    def spread(self) -> DataFrame:
        """Return the DataFrame, repartitioned for expensive work if it has too few partitions."""
        needs_repartition = 2 * self.rows.rdd.getNumPartitions() <= self.tasks
        return self.rows.repartition(self.tasks) if needs_repartition else self.rows


def measure(
    rows: DataFrame,
    *,
    free_shuffles: bool = False,
    folder: str | None = None,
    **aggregates: Column,
) -> MaterializedFrame:
    """Materialize ``rows``, computing the row count, size and ``aggregates`` in the same pass.

    If ``folder`` is given, write Parquet there instead of checkpointing. It must not already exist.
    """
    agg_exprs = {
        "count": F.count("*"),
        "bytes": total_bytes(rows.schema.fields),
        **aggregates,
    }
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    if folder:
        observed_df.write.parquet(folder)
        materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(folder)
        )
    else:
        materialized_df = materialize(observed_df, free_shuffles=free_shuffles)
    metrics = observation.get
    return MaterializedFrame(
        materialized_df, metrics.pop("count"), metrics.pop("bytes"), metrics
    )


def total_bytes(fields: list[StructField]) -> Column:
    """Sum the estimated size of ``fields``: eight bytes each, plus variable-length content."""
    size_exprs = [f"{8 * (len(fields) + 1)}L"]
    for field in fields:
        name = f"`{field.name}`"
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"8L * coalesce(array_size({name}), 0)")
        elif isinstance(data_type, StringType | BinaryType | ArrayType | StructType):
            size_exprs.append(f"coalesce(octet_length(string({name})), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn`` on ``rows`` and return the row count without a second pass."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def with_salt(rows: DataFrame, salt_col: str) -> DataFrame:
    """Add a uniformly distributed salt column that differs even between duplicate rows.

    Each partition is sorted by content to make the salt deterministic. A retried task assigns the
    same values, so shuffling on the salt cannot drop or duplicate rows.
    """
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*rows.columns), *rows.columns)
    return sorted_df.withColumn(salt_col, F.xxhash64(F.monotonically_increasing_id()))


def is_one_of(column: str, values: Iterable[int | str]) -> Column:
    """Like ``Column.isin``, but avoids a JVM call per value, so it suits thousands of values."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value:d}"
        for value in values
    ]
    return (
        F.expr(f"`{column}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )


def literal_array(records: Sequence[dict], schema: str) -> Column:
    """Build a literal array of structs, such as the configurations for a parameter sweep."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal records without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, schema))
    )
