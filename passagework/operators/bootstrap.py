"""Paired Poisson bootstrap confidence intervals for differences between variants (Chamandy, 2012).

Within a resample, a unit's weight depends only on its ID, so tasks weight their rows independently
and a single aggregation sums all resamples. Each unit has the same weight in every variant, which
cancels out the per-unit difficulty that the variants share.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.functions.vectors import sum_vectors

# CDF of Poisson(1), truncated at the resolution of a 32-bit random draw.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def poisson_weight(resample_id: Column, unit_id: Column) -> Column:
    """Return a unit's Poisson(1) weight in a resample, from the first 32 bits of the IDs' MD5."""
    digest = F.md5(F.concat_ws(":", resample_id.cast("string"), unit_id.cast("string")))
    uniform_draw = F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") / 2**32
    return sum(
        (uniform_draw >= cumulative_prob).cast("int") for cumulative_prob in POISSON_CDF
    )


def bootstrap_mean_intervals(
    df: DataFrame,
    unit_col: str,
    values: Sequence[Column],
    num_resamples: int = 1000,
    tail_denominator: int = 40,
) -> DataFrame:
    """Compute a bootstrap confidence interval for the mean of each column in ``values``.

    Returns one row per column, keyed by ``position``, with the unit ``count``, the ``mean``, and
    the bounds ``low`` and ``high``, or no rows if ``df`` is empty. Each bound excludes
    ``1 / tail_denominator`` of the resampled means. Empty resamples are dropped.
    """
    # Resample 0 is the original data. The first element of each resample's sums is its total weight.
    resample_id = F.col("resample")
    sums = F.col("sums")
    weight = F.when(resample_id == 0, 1).otherwise(
        poisson_weight(resample_id, F.col(unit_col))
    )
    means = F.transform(F.slice(sums, 2, len(values)), lambda total: total / sums[0])
    sorted_means = F.sort_array(F.collect_list(F.when(resample_id > 0, F.col("value"))))

    def quantile(numerator: int) -> Column:
        return F.get(
            sorted_means,
            F.ceil(F.size(sorted_means) * numerator / tail_denominator).cast("int") - 1,
        )

    return (
        df.select(unit_col, F.array(F.lit(1.0), *values).alias("values"))
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("weight", F.explode(F.array(weight)))
        .filter(F.col("weight") > 0)
        .withColumn(
            "values", F.transform("values", lambda value: value * F.col("weight"))
        )
        .groupBy(resample_id)
        .agg(sum_vectors("values").alias("sums"))
        .select(
            resample_id,
            sums[0].alias("weight"),
            F.posexplode(means).alias("position", "value"),
        )
        .groupBy("position")
        .agg(
            F.min_by("weight", resample_id).cast("long").alias("count"),
            F.min_by("value", resample_id).alias("mean"),
            quantile(1).alias("low"),
            quantile(tail_denominator - 1).alias("high"),
        )
    )
