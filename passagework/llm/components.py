"""Connected components of a graph, computed entirely with DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.frames import MaterializedFrame
from passagework.llm.corpus import build_lookup, save


def find_connected_components(edges: DataFrame) -> MaterializedFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns and is undirected. Each iteration hooks every node to its
    smallest neighbour, applies path compression to the resulting trees, and continues with the
    edges between trees. The number of trees at least halves every two iterations.
    """
    edges = save(_canonicalize_edges(edges.toDF("a", "b")))
    roots = None
    while True:
        parents_df = edges.rows.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("root")
        )
        forest = compress_paths(save(parents_df))
        if roots is None:
            roots = forest
        else:
            roots = save(
                _replace_with_parent(roots.rows, "root", forest).unionByName(
                    forest.rows
                )
            )
        edges = save(
            _canonicalize_edges(
                _replace_with_parent(
                    _replace_with_parent(edges.rows, "a", forest), "b", forest
                )
            )
        )
        if not edges.count:
            return roots


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _with_parent(
    df: DataFrame, node_column: str, forest: MaterializedFrame
) -> DataFrame:
    parents = MaterializedFrame(
        forest.rows.toDF(node_column, "parent"), forest.count, forest.bytes, {}
    )
    return build_lookup(parents, node_column).join(
        df, "left", salt=F.xxhash64(*df.columns)
    )


def _replace_with_parent(
    df: DataFrame, node_column: str, forest: MaterializedFrame
) -> DataFrame:
    """Replace each node in ``node_column`` with its parent, if it has one."""
    updated_df = _with_parent(df, node_column, forest).withColumn(
        node_column, F.coalesce("parent", node_column)
    )
    return updated_df.drop("parent")


def compress_paths(forest: MaterializedFrame) -> MaterializedFrame:
    """Point every ``node`` at its ``root`` by pointer jumping, halving the depth in each step."""
    while True:
        grandparents = save(
            _with_parent(forest.rows, "root", forest), moved=F.count("parent")
        )
        if not grandparents.facts["moved"]:
            return forest
        compressed_df = grandparents.rows.select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        forest = MaterializedFrame(compressed_df, forest.count, forest.bytes, {})
