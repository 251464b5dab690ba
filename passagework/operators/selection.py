"""Each question's best ``k`` rows where ``k`` is too large for a task to discard anything.

A first scan only counts: every task keeps a histogram of each question's scores, and the sum of
those shows the narrow range that holds the k-th best. If that range is crowded, it is counted again
in finer bins. The last scan then emits the rows in the range or above, which are barely more than
``k``, and only those within the range have to be sorted.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagework import joins, linalg
from passagework.frames import Measured, materialize, measure
from passagework.functions.vectors import SCORE_STEPS, ranking_score, sum_vectors
from passagework.operators.blocks import DEFAULT_LIMITS, Block, BlockJoin, Limits
from passagework.operators.encodings import Vectors
from passagework.operators.numbering import number_rows
from passagework.schemas import DOUBLE, LONG, VECTOR, struct

BINS = 1024
_HISTOGRAMS_PER_TILE = 8192

# A range is narrowed until it holds at most this share of k, and this many rows more.
_SURPLUS_SHARE = 0.25
_SURPLUS_ROWS = 16

# Scores from ``_low`` up to but without ``_high``, in the steps of ``ranking_score``. The range
# holds ``_inside`` rows, of which the best ``_places`` are still among the first k.
_RANGE = "_low long, _high long, _inside long, _places long"


def select_best(
    questions: DataFrame,
    store: DataFrame,
    k: int,
    encoding: Vectors,
    *,
    within: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """The pairs that ``nearest`` gives for these arguments, with their ``score`` but no rank."""
    keys = [name for name in questions.columns if name not in ("embedding", within)]
    ties = [name for name in store.columns if name != "embedding"]
    pairs, largest = contenders(
        questions, store, k, encoding, within=within, limits=limits
    )
    certain = pairs.filter(F.col("_places").isNull())
    ranked = rank_hits(pairs.dropna(subset="_places"), ["_question"], ties, largest)
    admitted = ranked.filter(F.col("rank") <= F.col("_places"))
    return certain.union(admitted.select(certain.columns)).select(*keys, *ties, "score")


def contenders(
    questions: DataFrame,
    store: DataFrame,
    k: int,
    encoding: Vectors,
    *,
    within: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> tuple[DataFrame, int]:
    """All pairs that leave the scans, and the most of one question that compete for ``_places``."""
    counts = struct(_question=LONG, counts=VECTOR)
    narrower = replace(
        limits, tile_questions=min(limits.tile_questions, _HISTOGRAMS_PER_TILE)
    )
    counting = BlockJoin(
        _Histograms(encoding), counts, encoding, within, narrower, _added_up
    )
    everything = {
        "_low": -int(SCORE_STEPS),
        "_high": int(SCORE_STEPS) + 1,
        "_places": k,
    }
    numbered = questions.withColumn("_question", F.monotonically_increasing_id())
    start = {name: F.lit(value).cast("long") for name, value in everything.items()}
    asked = _narrowed(counting, counting.prepare(numbered.withColumns(start)), store, k)

    keys = [name for name in numbered.columns if name not in ("embedding", within)]
    payload = store.drop("embedding").schema
    schema = struct(
        numbered.select(keys).schema, payload, score=DOUBLE, _places=LONG
    ).toNullable()
    emitting = BlockJoin(
        _Reaching(encoding, keys, payload.names), schema, encoding, within, limits
    )
    return materialize(emitting.run(asked, store)), asked.facts["largest"] or 0


def rank_hits(
    hits: DataFrame, keys: list[str], ties: list[str], largest: int
) -> DataFrame:
    """Add each hit's ``rank`` from 1 by score and ``ties``, given the ``largest`` list's length.

    Lists that are too long for one task are sorted across tasks.
    """
    hits = hits.withColumn("_cost", -ranking_score(F.col("score")))
    if largest <= joins.HEAVY_KEY_ROWS:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_cost", *ties))
    else:
        listed = hits.withColumn("_list", F.struct(*keys))
        hits = number_rows(listed, ["_cost"], ties, within=["_list"])
        rank = (F.col("position") + 1).cast("int")
    return hits.withColumn("rank", rank).drop("_cost", "_list", "position")


def _narrowed(
    counting: BlockJoin, asked: Measured, store: DataFrame, k: int
) -> Measured:
    """The questions with ranges that hold few rows, or only rows of one score."""
    vectors = store.select(*filter(None, [counting.within]), "embedding")
    is_wide = F.col("_high") - F.col("_low") > 1
    is_crowded = is_wide & (F.col("_inside") > _SURPLUS_SHARE * k + _SURPLUS_ROWS)
    narrow = F.arrow_udf(_bin_of_last_place, _RANGE)(
        "counts", "_low", "_high", "_places"
    )
    settled = None
    while True:
        # A task holds a histogram for each of its questions, which may outweigh their vectors.
        loaded = replace(asked, bytes=asked.bytes + 8 * BINS * asked.count)
        parts = counting.run(loaded, vectors).groupBy("_question")
        counted = asked.rows.join(
            parts.agg(sum_vectors("counts").alias("counts")), "_question"
        )
        kept = asked.rows.drop("_low", "_high", "_inside", "_places").columns
        rows = counted.withColumn("_range", narrow).select(*kept, "_range.*")
        everyone = measure(
            rows if settled is None else rows.union(settled),
            crowded=F.count_if(is_crowded),
            largest=F.max("_inside"),
        )
        if not (crowded := everyone.facts["crowded"]):
            return everyone
        settled = everyone.rows.filter(~is_crowded)
        size = everyone.bytes * crowded // everyone.count
        asked = replace(
            everyone, rows=everyone.rows.filter(is_crowded), count=crowded, bytes=size
        )


def _bin_widths(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return -(-(high - low) // BINS)


def _bin_of_last_place(counts: pa.Array, *ranges: pa.Array) -> pa.Array:
    counts = linalg.to_matrix(counts, BINS).astype(np.int64)
    low, high, places = map(np.asarray, ranges)
    at_or_above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    last = np.maximum((at_or_above >= places[:, None]).sum(axis=1) - 1, 0)
    inside, reached = (
        table[np.arange(len(last)), last] for table in (counts, at_or_above)
    )
    start = low + last * _bin_widths(low, high)
    end = np.minimum(start + _bin_widths(low, high), high)
    columns = [start, end, inside, places - (reached - inside)]
    return pa.StructArray.from_arrays(columns, ["_low", "_high", "_inside", "_places"])


@dataclass(frozen=True)
class _Scorer:
    encoding: Vectors

    def reaching(self, asked: Block, stored: Block) -> Iterator[tuple[np.ndarray, ...]]:
        """The questions, rows, scores and steps of the pairs that reach the question's range."""
        low = np.asarray(asked.rows["_low"])
        for part in linalg.slabs(len(asked), len(stored)):
            scores = self.encoding.scores(
                asked.vectors[part], stored.rows, stored.vectors
            )
            steps = np.rint(scores * SCORE_STEPS)
            lines, rows = np.nonzero(steps >= low[part, None])
            yield lines + part.start, rows, scores[lines, rows], steps[
                lines, rows
            ].astype(np.int64)


class _Histograms(_Scorer):
    def __call__(self, asked: Block, stored: Block) -> pa.Table:
        low, high = (np.asarray(asked.rows[name]) for name in ("_low", "_high"))
        counts = np.zeros((len(asked), BINS))
        widths = _bin_widths(low, high)
        for lines, _, _, steps in self.reaching(asked, stored):
            lines, steps = (values[steps < high[lines]] for values in (lines, steps))
            np.add.at(
                counts.ravel(),
                lines * BINS + (steps - low[lines]) // widths[lines],
                1.0,
            )
        return pa.table(
            {"_question": asked.rows["_question"], "counts": linalg.to_lists(counts)}
        )


def _added_up(histograms: pa.Table) -> pa.Table:
    questions, order, starts = linalg.runs(np.asarray(histograms["_question"]))
    sums = np.add.reduceat(linalg.to_matrix(histograms["counts"], BINS)[order], starts)
    return pa.table([questions, linalg.to_lists(sums)], schema=histograms.schema)


@dataclass(frozen=True)
class _Reaching(_Scorer):
    keys: list[str]
    payload: list[str]

    def __call__(self, asked: Block, stored: Block) -> pa.Table:
        lines, rows, scores, steps = map(
            np.concatenate, zip(*self.reaching(asked, stored))
        )
        high, places = (
            np.asarray(asked.rows[name])[lines] for name in ("_high", "_places")
        )
        askers = asked.rows.select(self.keys).take(lines)
        found = stored.rows.select(self.payload).take(rows)
        columns = [
            *askers.columns,
            *found.columns,
            scores,
            pa.array(places, mask=steps >= high),
        ]
        return pa.table(columns, [*self.keys, *self.payload, "score", "_places"])
