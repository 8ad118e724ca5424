"""Distributed connected components using iterative joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from curbside.operators.joins import WEIGHT, key_weight, skew_aware_join
from curbside.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``node``-``parent`` edges until each parent is the minimum node of its component.

    The minimum node has no row of its own. Each iteration halves the paths of minimum neighbours
    by pointer jumping and moves the other edges up those paths (Liu and Tarjan 2019). The edge
    count never grows, and high-degree nodes are handled by partial aggregation and salted joins.
    """
    edges = _materialize_oriented_edges(edges, col("node"), col("parent"))
    while not (inner_nodes := _inner_nodes(edges)).isEmpty():
        for endpoint in ("node", "parent"):
            lookup = inner_nodes.withColumnsRenamed(
                {"node": endpoint, "least": f"above_{endpoint}"}
            )
            edges = skew_aware_join(edges, lookup, [endpoint], "left")
        has_smaller_parent = col("above_node") < col("parent")
        edges = _materialize_oriented_edges(
            edges,
            when(has_smaller_parent, col("above_node")).otherwise(col("node")),
            coalesce("above_parent", "parent"),
        )
    return edges


def _materialize_oriented_edges(
    edges: DataFrame, src: Column, dst: Column
) -> DataFrame:
    oriented = edges.select(greatest(src, dst), least(src, dst)).toDF("node", "parent")
    return materialize(oriented.filter(col("node") != col("parent")).distinct())


def _inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and at least two edges, with their minimum parent as ``least``."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(F.min("parent").alias("least"), key_weight())
    return materialize(nodes.filter(col("least").isNotNull() & (col(WEIGHT) > 1)))
