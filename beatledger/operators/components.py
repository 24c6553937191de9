"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
It shortens paths geometrically and never increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.joins import join_salted
from beatledger.runtime import materialize


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct edges from the higher ``node`` to the lower ``root``, without self-loops."""
    directed = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return directed.where(F.col("node") != F.col("root")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours.

    The join is salted because one root may have most of the edges.
    """
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_salted(edges, min_neighbours, "root", "node", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to their minimum."""
    new_src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_get_min_neighbours(edges), "node")
    return _orient_edges(joined.withColumn("moved", new_src), "moved", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points at a root has no other edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    has_extra_edges = (F.count_if(F.col("role") == "node") > 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("member")
        .agg(has_extra_edges.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for each non-root node; the root is its component's minimum node."""
    edges = materialize(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
