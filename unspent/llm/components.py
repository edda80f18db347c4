"""Distributed connected components, computed by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from unspent.llm.joins import prepare_skew_join, materialize_small


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `root`, the smallest node in its component.

    The number of iterations is logarithmic in the component size. Neighbours are only aggregated or joined, never
    collected into a list, so high-degree nodes do not cause straggler tasks.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize_small(
        edges.filter(col("node") != col("root")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize_small(_small_star(_large_star(edges)), "edges")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(new_node.alias("node"), col("lowest").alias("root")).distinct()
