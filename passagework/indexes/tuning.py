"""Finds the smallest ``n_probe`` that reaches a target recall, and saves it with the index.

A search finds a true neighbour if and only if it probes that neighbour's cell. One exact search
over representative queries therefore gives the recall for every ``n_probe``: only the rank of each
neighbour's cell in its query's probe order is needed. No trial search is run.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame, materialize, measure
from passagework.indexes.cells import CellIndex
from passagework.operators.encodings import PackedVectors
from passagework.operators.search import nearest

# Multiplier for the maximum n_probe when no value evaluated so far reaches the target recall.
_PROBE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class TuningResult:
    """The selected ``n_probe``, and a recall ``curve`` with one row per evaluated value.

    Each row has the ``question_count``, the mean fraction of rows scanned (``scanned_share``), the
    mean ``recall``, and a lower confidence bound on recall for similar queries (``recall_floor``).
    """

    n_probe: int
    curve: DataFrame


def tune(
    index: CellIndex,
    questions: DataFrame,
    k: int,
    recall: float = 0.95,
    confidence: float = 0.95,
) -> TuningResult:
    """Save the smallest ``n_probe`` whose lower bound reaches ``recall`` as the top-``k`` default.

    Each valid ``embedding`` in ``questions`` is one sample of the expected query traffic. If the
    sample is too small for any bound to reach the target, all cells are probed. The value is
    specific to this build's cells, so a rebuild resets it. Recall lost by searching quantised codes
    is not accounted for.
    """
    if not (0 < recall <= 1 and 0.5 <= confidence < 1):
        raise ValueError("recall must be in (0, 1], and confidence in [0.5, 1)")
    if index.is_restricted:
        raise ValueError(
            "an effort holds for the whole index; tune that, not a restriction"
        )
    queries_df = materialize(
        questions.select(F.monotonically_increasing_id().alias("id"), "embedding")
    )
    vectors_df = index.rows().select("cell", "embedding")
    hits_df = nearest(queries_df, vectors_df, k, PackedVectors(index.width))
    cell_hits_df = hits_df.groupBy("id", "cell").agg(F.count("*").alias("hits"))
    ground_truth_df = materialize(
        cell_hits_df.withColumn("all", F.sum("hits").over(Window.partitionBy("id")))
    )
    cell_sizes = measure(
        vectors_df.groupBy("cell").agg(F.count("*").alias("rows")), total=F.sum("rows")
    )

    num_cells = max(1, index.cell_count)
    max_probes = math.isqrt(num_cells)
    meets_target = F.col("recall_floor") >= recall
    while True:
        max_probes = min(num_cells, _PROBE_GROWTH_FACTOR * max_probes)
        curve_df = _compute_recall_curve(
            index.probe(queries_df, max_probes), ground_truth_df, cell_sizes
        )
        curve_df = curve_df.withColumn("recall_floor", _wilson_lower_bound(confidence))
        curve = measure(curve_df, least=F.min(F.when(meets_target, F.col("n_probe"))))
        if curve.facts["least"] or max_probes == num_cells:
            break
    n_probe = curve.facts["least"] or num_cells
    index.save_effort(k, n_probe)
    return TuningResult(n_probe, curve.rows)


def _compute_recall_curve(
    probes_df: DataFrame, ground_truth_df: DataFrame, cell_sizes: MaterializedFrame
) -> DataFrame:
    running_window = Window.partitionBy("id").orderBy("place")
    recall = F.sum("hits").over(running_window) / F.max("all").over(running_window)
    scanned_share = F.sum("rows").over(running_window) / (
        cell_sizes.facts["total"] or 1
    )
    # No list is empty. A plain explode would check that by repeating the probe in a second worker.
    return (
        probes_df.select("id", F.posexplode_outer("cell").alias("place", "cell"))
        .join(cell_sizes.for_join(), "cell", "left")
        .join(ground_truth_df, ["id", "cell"], "left")
        .select("place", recall.alias("found"), scanned_share.alias("scanned"))
        .fillna(0.0)
        .groupBy((F.col("place") + 1).alias("n_probe"))
        .agg(
            F.count("*").alias("question_count"),
            F.avg("scanned").alias("scanned_share"),
            F.avg("found").alias("recall"),
        )
    )


def _wilson_lower_bound(confidence: float) -> Column:
    """Return the Wilson lower bound, conservative as Bernoulli variance is maximal on [0, 1]."""
    mean = F.col("recall")
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / F.col("question_count")
    return (
        mean + z2_over_n / 2 - F.sqrt(z2_over_n * (mean * (1 - mean) + z2_over_n / 4))
    ) / (1 + z2_over_n)
