"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in logarithmic bins, so every quantile has a relative error of at most 1%
(DDSketch; Masson, Rim and Lee, 2019). Merging sums the bin counts, so results do not depend on
partitioning, and sketches from separate batches can be saved and merged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BIN_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values in this bin or below (under 1e-9) are treated as zero.
_ZERO_BIN = math.floor(math.log(1e-9, _BIN_GROWTH_FACTOR))


def sketch(df: DataFrame, group_cols: Sequence[str], value: Column) -> DataFrame:
    """Sketch non-null ``value`` per group, returning ``group_cols``, ``bin`` and ``count``."""
    bin_index = F.greatest(F.ceil(F.log(_BIN_GROWTH_FACTOR, value)), F.lit(_ZERO_BIN))
    return (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, bin_index.alias("bin"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``group_cols`` values."""
    return sketches.groupBy(*group_cols, "bin").agg(F.sum("count").alias("count"))


def compress_sketches(
    sketches: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Resample each sketch to ``size`` values at evenly spaced quantiles."""
    window = Window.partitionBy(*group_cols)
    cumulative = F.sum("count").over(window.orderBy("bin"))
    total = F.sum("count").over(window)
    start_rank, end_rank = (
        F.floor(size * n / total + 0.5)
        for n in (cumulative - F.col("count"), cumulative)
    )
    return sketches.withColumn("count", end_rank - start_rank).filter(
        F.col("count") > 0
    )


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's total ``count`` and an estimate column for each of ``quantiles``."""
    window = Window.partitionBy(*group_cols)
    bin_value = 2 * F.pow(F.lit(_BIN_GROWTH_FACTOR), "bin") / (1 + _BIN_GROWTH_FACTOR)
    cdf = sketches.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("bin"))
            / F.sum("count").over(window),
            "value": F.when(F.col("bin") > _ZERO_BIN, bin_value).otherwise(0.0),
        }
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= quantile, F.col("value"))).alias(name)
        for name, quantile in quantiles.items()
    )
    return cdf.groupBy(*group_cols).agg(F.sum("count").alias("count"), *quantile_cols)
