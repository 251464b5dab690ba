"""Group near-duplicate documents with an exact Jaccard similarity join on their shingle sets.

Unrelated documents are all at distance 1 from any pivot, so distance alone cannot partition them.
The initial regions therefore come from prefix filtering: two similar sets must share one of their
rarest shingles, the lowest document id with that shingle is its pivot, and each document is
assigned to the regions of all its pivots. Regions are then split recursively by distance to pivots
(see ``voronoi``), across tasks while they are large and within a task after that. Large regions
that cannot be split by distance fall back to a tiled pairwise comparison.

Only enough edges to connect each group are generated, so a million near duplicates cost about a
million comparisons. Nothing is sampled or capped; the result is exact up to 64-bit hash collisions.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame
from passagework.llm.arrays import mix_hash
from passagework.llm.components import find_connected_components
from passagework.llm.corpus import (
    MAX_TASKS,
    Corpus,
    join_as_struct,
    choose_group_count,
    build_lookup,
    save,
    unused_column_name,
    expand_struct,
)
from passagework.llm.shingle_sets import build_shingle_sets
from passagework.llm.voronoi import LINKED, MAX_SHARE, NUM_PIVOTS, MetricSpace

# Maximum load that one task joins at a time, in tokens. Each set adds a fixed overhead.
REGION_LOAD = 1 << 18
_SET_OVERHEAD = 256
_REGIONS_PER_TASK = 8

_SET_COLUMNS = ["doc", "size", "tokens", "weights"]
_MEMBER_COLUMNS = ["region", *_SET_COLUMNS, "settled"]
_ROUTED_SCHEMA = (
    "doc long, size long, tokens array<long>, weights array<long>,"
    " region long, settled long, pivot long, parent_load long"
)


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    Two documents are linked if their shingle sets have a Jaccard index of at least ``similarity``.
    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.

    Null or blank texts have no shingles and are never linked. Duplicate rows count as one document
    and get the same result. Null, non-integer or conflicting ids are replaced as described in
    ``Corpus``. Texts are never truncated, and empty input produces empty output. Result columns
    overwrite input columns of the same name; all other columns pass through.
    """
    corpus = Corpus.of(docs, id_column, text_column)
    shingle_sets, roots = _cluster_by_similarity(corpus, similarity, shingle_words)
    sizes = shingle_sets.select("doc", "size")
    joined_df, facts_column = corpus.with_facts(
        save(join_as_struct(sizes, F.col("doc"), build_lookup(roots, "node"), "up"))
    )
    result = F.struct(
        F.coalesce(F.col(facts_column)["size"], F.lit(0)).alias("n_shingles"),
        F.coalesce(F.col(facts_column)["up"]["root"], F.col(corpus.key)).alias(
            "component_id"
        ),
    )
    return expand_struct(joined_df, result).drop(corpus.key, facts_column)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group defined by ``group_near_duplicates``."""
    corpus = Corpus.of(docs, id_column, text_column)
    _, roots = _cluster_by_similarity(corpus, similarity, shingle_words)
    root_column = unused_column_name(corpus.rows, "root")
    deduplicated_df = join_as_struct(
        corpus.rows, F.col(corpus.key), build_lookup(roots, "node"), root_column
    )
    deduplicated_df = deduplicated_df.filter(F.col(root_column).isNull())
    if corpus.has_repeated_ids:
        deduplicated_df = deduplicated_df.dropDuplicates([corpus.key])
    return deduplicated_df.drop(corpus.key, root_column)


def _cluster_by_similarity(
    corpus: Corpus, similarity: float, shingle_words: int
) -> tuple[DataFrame, MaterializedFrame]:
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and shingle_words at least 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    shingle_sets = save(build_shingle_sets(corpus, shingle_words)).rows
    return shingle_sets, find_connected_components(
        _find_edges(_assign_initial_regions(shingle_sets, threshold), threshold)
    )


def _shared_size() -> Column:
    return F.aggregate(
        "weights", F.lit(0).cast("long"), lambda total, weight: total + weight
    )


def _estimate_load() -> Column:
    return F.sum(F.size("tokens") + _SET_OVERHEAD)


def _assign_initial_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to the pivot regions of its prefix tokens (prefix filtering)."""

    def extend_prefix(acc: Column, weight: Column) -> Column:
        can_reach_threshold = (
            acc["left"] * threshold.denominator >= F.col("size") * threshold.numerator
        )
        remaining = acc["left"] - weight
        count = acc["count"] + can_reach_threshold.cast("int")
        return F.struct(remaining.alias("left"), count.alias("count"))

    initial_state = F.struct(_shared_size().alias("left"), F.lit(0).alias("count"))
    prefix = F.slice(
        "tokens", 1, F.aggregate("weights", initial_state, extend_prefix)["count"]
    )
    postings = shingle_sets.select("doc", F.explode(prefix).alias("token"))
    pivots = postings.groupBy("token").agg(
        F.min("doc").alias("region"), F.count("*").alias("docs")
    )
    pivots = build_lookup(save(pivots.filter("docs > 1").drop("docs")), "token")
    assignments = (
        pivots.join(postings, salt=F.xxhash64("doc")).select("doc", "region").distinct()
    )
    null_load = F.lit(None).cast("long")
    return shingle_sets.join(assignments, "doc").withColumns(
        {"settled": F.lit(0).cast("long"), "parent_load": null_load}
    )


def _find_edges(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges with the same connectivity as all similar pairs in the ``members`` regions."""
    members = save(members).rows
    edge_dfs = []
    small_region_dfs = []
    total_load = 0
    while True:
        is_large = _estimate_load() > REGION_LOAD
        is_unsplittable = _estimate_load() > MAX_SHARE * F.max("parent_load")
        strategy = (
            F.when(~is_large, "join").when(is_unsplittable, "tile").otherwise("split")
        )
        needs_comparison = (F.count("*") > 1) & (F.bit_and("settled") == 0)
        regions = save(
            members.groupBy("region")
            .agg(
                _estimate_load().alias("load"),
                F.when(needs_comparison, strategy).alias("plan"),
            )
            .filter(F.col("plan").isNotNull()),
            load=F.sum("load"),
            **{plan: F.count_if(F.col("plan") == plan) for plan in ("tile", "split")},
        )
        total_load += regions.facts["load"] or 0
        planned_df = build_lookup(regions, "region").join(
            members, salt=F.xxhash64("doc")
        )
        small_region_dfs.append(
            planned_df.filter("plan = 'join'").select(_MEMBER_COLUMNS)
        )
        if regions.facts["tile"]:
            small_region_dfs.append(_tile_regions(planned_df.filter("plan = 'tile'")))
        if not regions.facts["split"]:
            break
        members = save(
            _split_regions(planned_df.filter("plan = 'split'"), threshold)
        ).rows
        edge_dfs.append(
            members.filter(F.col("settled").bitwiseAND(LINKED) != 0).select(
                "doc", "pivot"
            )
        )
    # The join is compute-heavy for its input size, so Spark must not coalesce these partitions.
    num_partitions = min(
        choose_group_count(members, total_load // _REGIONS_PER_TASK, REGION_LOAD),
        MAX_TASKS,
    )
    regions = reduce(DataFrame.union, small_region_dfs).repartition(
        num_partitions, "region"
    )
    return reduce(DataFrame.union, edge_dfs, _join_regions(regions, threshold))


def _unique_shingle_order() -> Column:
    """Build a sort key on a set's fraction of unique shingles. Typical sets make good pivots."""
    return F.struct(
        (1 - _shared_size() / F.col("size")).alias("own"), F.xxhash64("doc", "region")
    )


def _split_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Split large regions, salting each across tasks that all get the same pivot candidates."""

    def assign_subregions(table: pa.Table) -> pa.Table:
        table = table.sort_by([("own", "ascending"), ("doc", "ascending")])
        space = MetricSpace(table, threshold)
        num_candidates = len(table) - table["own"].null_count
        indexes = np.arange(len(table))
        settled = np.asarray(table["settled"][num_candidates:])
        parent_hashes = mix_hash(np.asarray(table["region"]))
        loads = np.asarray(table["load"])
        subregions = []
        for pivot, member_idx, masks in space.split(
            indexes[num_candidates:], settled, indexes[:num_candidates]
        ):
            pivots = np.full(len(member_idx), space.docs[pivot])
            region_ids = mix_hash(parent_hashes[member_idx] + mix_hash(pivots)).view(
                np.int64
            )
            new_columns = dict(
                region=region_ids,
                settled=masks,
                pivot=pivots,
                parent_load=loads[member_idx],
            )
            subregions.append(
                pa.table(
                    {name: table[name].take(member_idx) for name in _SET_COLUMNS}
                    | new_columns
                )
            )
        return pa.concat_tables(subregions)

    num_buckets = F.ceil(F.col("load") / REGION_LOAD)
    salt = F.xxhash64("region", "doc")
    best_candidate = F.min_by(
        F.struct(*_SET_COLUMNS, _unique_shingle_order()["own"].alias("own")),
        _unique_shingle_order(),
    ).alias("best")
    candidates = (
        members.groupBy("region", "load", F.pmod(salt, F.lit(NUM_PIVOTS)))
        .agg(best_candidate)
        .select("region", "load", "best.*")
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    )
    salted_df = members.select(
        *_MEMBER_COLUMNS, "load", F.pmod(salt, num_buckets).alias("part")
    )
    combined_df = salted_df.unionByName(candidates, allowMissingColumns=True)
    return combined_df.groupBy("region", "part").applyInArrow(
        assign_subregions, _ROUTED_SCHEMA
    )


def _tile_regions(members: DataFrame) -> DataFrame:
    """Bucket each region by ``settled`` bitmask and pair the buckets whose masks are disjoint."""
    num_buckets = F.ceil(2 * _estimate_load() / REGION_LOAD).alias("parts")
    mask_groups = (
        members.groupBy("region", "settled").agg(num_buckets).groupBy("region")
    )
    mask_groups = save(
        mask_groups.agg(F.collect_list(F.struct("settled", "parts")).alias("kinds"))
    )
    settled = F.col("settled")
    salt = F.xxhash64("doc")
    num_group_buckets = F.filter("kinds", lambda group: group["settled"] == settled)[0][
        "parts"
    ]
    disjoint_groups = F.filter(
        "kinds", lambda group: group["settled"].bitwiseAND(settled) == 0
    )
    paired_df = (
        build_lookup(mask_groups, "region")
        .join(members.select(_MEMBER_COLUMNS), salt=salt)
        .withColumn("own", F.array(settled, F.pmod(salt, num_group_buckets)))
        .withColumn("kind", F.explode(disjoint_groups))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("kind.parts") - 1)))
    )
    bucket = F.col("own")
    other_bucket = F.array("kind.settled", "part")
    tile_id = F.xxhash64(
        "region", F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
    )
    side_mask = (
        F.when(bucket < other_bucket, 1)
        .when(bucket > other_bucket, 2)
        .otherwise(0)
        .cast("long")
    )
    return paired_df.select(
        tile_id.alias("region"), *_SET_COLUMNS, side_mask.alias("settled")
    )


def _join_regions(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Run the similarity join within each region. Every region must fit in a single task."""

    def find_local_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for region in batch["members"]:
                region_batch = pa.RecordBatch.from_struct_array(region.values)
                space = MetricSpace(region_batch, threshold)
                edges.append(
                    [
                        space.docs,
                        space.docs[space.connect(np.asarray(region_batch["settled"]))],
                    ]
                )
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["doc", "root"])

    sorted_members = F.sort_array(
        F.collect_list(
            F.struct(_unique_shingle_order()["own"], *_SET_COLUMNS, "settled")
        )
    )
    regions = (
        members.groupBy("region").agg(sorted_members.alias("members")).select("members")
    )
    return regions.mapInArrow(find_local_edges, "doc long, root long")
