"""Distributed row numbering and ranking that never need a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.frames import materialize, measure, with_salt
from passagework.joins import HeavyKeys

# Number of buckets whose partial top-k results are merged into one in each round.
MERGE_FAN_IN = 16


def top_k_per_group(
    df: DataFrame,
    k: int,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    num_buckets: int,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, with a one-based ``rank``.

    Each group is first ranked in ``num_buckets`` separate buckets. The partial results are merged
    by tree reduction, so no later task receives more than ``MERGE_FAN_IN * k`` rows per group.
    """
    df = df.withColumn("_heat", F.spark_partition_id())
    while True:
        df = df.withColumn(
            "_heat", F.col("_heat") % num_buckets if num_buckets > 1 else F.lit(0)
        )
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, "_heat").orderBy(*order_by)
        )
        df = df.withColumn("rank", rank).filter(F.col("rank") <= k)
        if num_buckets <= 1:
            return df.drop("_heat")
        num_buckets = -(-num_buckets // MERGE_FAN_IN)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    ties: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive, zero-based ``position``, ascending by ``order_by`` and then ``ties``.

    The ``order_by`` columns must be narrow and, without ``ties``, must uniquely identify a row.
    The tie-breakers in ``ties`` may be wide, such as text or vectors. Numbering restarts for each
    value of the ``within`` columns, which must be non-null.

    Rows are sorted into evenly sized range partitions. Each partition is numbered locally, then
    offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        _range_partition(df, [*within, *order_by], ties)
        .sortWithinPartitions(*within, *order_by, *ties)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    running_window = Window.partitionBy(F.lit(0), *within).orderBy("_range")
    offsets = (
        partitioned.groupBy(*within, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *within,
            "_range",
            (
                F.sum("_rows").over(running_window) - F.col("_rows") - F.col("_first")
            ).alias("_shift"),
        )
    )
    with_offsets = partitioned.join(measure(offsets).for_join(), [*within, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias("position")
    )


def _range_partition(
    df: DataFrame, key_cols: list[str], ties: Sequence[str]
) -> DataFrame:
    """Range-partition by ``key_cols``, splitting skewed keys across partitions.

    Spark collects a sample of the partitioning columns, so wide columns are excluded where
    possible. Only rows with a skewed key are split further: by ``ties``, then by a salt to
    separate duplicates.
    """
    if not ties or not (heavy_keys := HeavyKeys.of(df, key_cols)).count:
        return df.repartitionByRange(*key_cols)
    secondary_key = F.when(F.col("_parts") > 1, F.struct(*ties, "_salt"))
    salted = heavy_keys.with_parts(with_salt(df, "_salt"))
    return salted.repartitionByRange(*key_cols, secondary_key).select(df.columns)
