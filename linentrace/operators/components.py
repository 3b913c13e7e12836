"""Connected components of a graph, computed in a logarithmic number of iterations.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each step is an aggregation and a join, so the neighbors of a
high-degree node are never collected in a single task, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linentrace.operators.keyed import aggregate_by_key
from linentrace.sources.files import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    oriented_edges = materialize(oriented_edges, "components")
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges)), "components"
        )
    return oriented_edges.toDF("node", "root")


def _with_min_neighbor(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of the node in ``node_col`` and its neighbors."""
    min_neighbors = aggregate_by_key(
        edges, ["high"], F.min("low").alias("lowest")
    ).withColumnRenamed("high", node_col)
    return edges.join(min_neighbors, node_col, "left").withColumn(
        "lowest", F.coalesce("lowest", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood, itself included."""
    return (
        _with_min_neighbor(edges, "low")
        .select("high", F.col("lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum of its neighborhood."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbor(edges, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.bool_or(F.col("end") == "high").alias("leaf")
    )
    return degrees.filter(F.col("leaf") & (F.col("n") > 1)).isEmpty()
