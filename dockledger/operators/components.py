"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n nodes
takes about log2(n) iterations, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from dockledger.operators.joins import salt_column
from dockledger.operators.reshape import explode_rows
from dockledger.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each node and its neighbours. Salting avoids skew from high-degree nodes."""
    salted = edges.withColumn("salt", salt_column(edges.sparkSession, "neighbour"))
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min("neighbour").alias("lowest"))
        .withColumn(
            "lowest", least("node", F.min("lowest").over(Window.partitionBy("node")))
        )
    )
    return salted.join(min_neighbours, ["node", "salt"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (col("node"), col("neighbour"))
    return edges.select(
        explode_rows(
            {"node": src, "neighbour": dst} for src, dst in (endpoints, endpoints[::-1])
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("neighbour") > col("node")
    )
    return ascending_edges.select(
        col("neighbour").alias("node"), col("lowest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(src_node.alias("node"), col("lowest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    unconverged = bool_or(col("neighbour") < col("node")) & (count("*") > 1)
    return nodes.agg(unconverged.alias("unsettled")).where("unsettled").isEmpty()


def connected_components(df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return one row per ``node`` connected to another node, with its component's minimum id as ``component``."""
    edges = materialize(
        df.where(col(src_column) != col(dst_column))
        .select(
            greatest(src_column, dst_column).alias("node"),
            least(src_column, dst_column).alias("neighbour"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(col("neighbour").alias("node"), "neighbour").distinct()
    return edges.unionByName(roots).withColumnRenamed("neighbour", "component")
