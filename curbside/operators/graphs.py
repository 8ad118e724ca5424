"""PageRank and shortest paths over ``nodes(id)`` and ``edges(source, target, weight)``.

There is at most one edge per ordered pair of nodes, and weights are positive. A small set of nodes
has a small adjacency matrix, regardless of how many rows were aggregated into it, so tasks solve
it in memory. Across such blocks, or for a larger graph, each iteration is a join whose result is
materialized to the shared directory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from curbside.workspace import materialize, stored_result

MAX_MATRIX_NODES = 1_500

_MASS_SCHEMA = "id long, mass double"
_PATH_SCHEMA = "source long, target long, cost double"


@stored_result
def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each node's ``id`` and weighted PageRank as ``rank``. The ranks sum to 1.

    A dangling node distributes its rank uniformly, like teleportation. Omitting that flow only
    scales all ranks by the same factor, so this solves ``x = 1 + damping * inflow(x)`` and
    normalizes the solution. It uses block Jacobi iteration: each task solves one block of nodes
    exactly, given the inflow from the other blocks, until that inflow converges.
    """
    num_blocks = nodes.count() // MAX_MATRIX_NODES + 1

    def block_id(node_col: str) -> Column:
        return pmod(xxhash64(node_col), lit(num_blocks))

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = (damping * col("weight") / col("outgoing")).alias("share")
    shares = materialize(
        edges.join(out_weights, "source").select("source", "target", share)
    )
    intra_block = shares.filter(block_id("source") == block_id("target")).groupBy(
        block_id("source")
    )
    cross_block = shares.filter(block_id("source") != block_id("target"))

    inflow = teleport_mass = nodes.select("id", lit(1.0).alias("mass"))
    cross_mass = 0.0
    while True:
        block_inflow = (
            inflow.groupBy("id")
            .agg(F.sum("mass").alias("mass"))
            .groupBy(block_id("id"))
        )
        masses = materialize(
            block_inflow.cogroup(intra_block).applyInArrow(_solve_block, _MASS_SCHEMA)
        )
        flow = masses.join(cross_block, col("id") == col("source")).select(
            col("target").alias("id"), (col("mass") * col("share")).alias("mass")
        )
        # Flows never decrease, so the increase in their total is the sum of all absolute changes.
        total_mass = _total_mass(masses)
        prev_cross_mass = cross_mass
        cross_mass = _total_mass(flow)
        if cross_mass - prev_cross_mass <= tolerance * total_mass:
            return masses.select("id", (col("mass") / total_mass).alias("rank"))
        inflow = teleport_mass.union(flow)


def shortest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to every other reachable ``target``."""
    ids = _collect_ids_if_small(nodes)
    if ids is None:
        return _shortest_paths_by_joins(edges)
    spark = nodes.sparkSession
    matrix = spark.sparkContext.broadcast(
        _build_adjacency_matrix(ids, edges, absent=np.inf)
    )

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_index in batch["id"].to_pylist():
                costs = _single_source_costs(source_index, matrix.value)
                reachable = np.isfinite(costs) & (ids != ids[source_index])
                sources = np.full(reachable.sum(), ids[source_index])
                yield pa.record_batch(
                    {
                        "source": sources,
                        "target": ids[reachable],
                        "cost": costs[reachable],
                    }
                )

    return spark.range(len(ids)).mapInArrow(compute_paths, _PATH_SCHEMA)


def _collect_ids_if_small(nodes: DataFrame) -> np.ndarray | None:
    ids = [row.id for row in nodes.select("id").take(MAX_MATRIX_NODES + 1)]
    return (
        np.sort(np.array(ids, dtype=np.int64)) if len(ids) <= MAX_MATRIX_NODES else None
    )


def _build_adjacency_matrix(
    ids: np.ndarray, edges: DataFrame, absent: float
) -> np.ndarray:
    edge_table = edges.select("source", "target", "weight").toArrow()
    source, target, weight = (column.to_numpy() for column in edge_table.columns)
    matrix = np.full((len(ids), len(ids)), absent)
    matrix[ids.searchsorted(source), ids.searchsorted(target)] = weight
    return matrix


def _single_source_costs(source_index: int, matrix: np.ndarray) -> np.ndarray:
    """Run Bellman-Ford, relaxing only the edges from nodes whose cost has just improved."""
    costs = matrix[source_index].copy()
    improved = np.isfinite(costs)
    while improved.any():
        candidate_costs = (costs[improved, None] + matrix[improved]).min(axis=0)
        improved = candidate_costs < costs
        costs[improved] = candidate_costs[improved]
    return costs


def _solve_block(given: pa.Table, shares: pa.Table) -> pa.Table:
    given = given.sort_by("id")
    ids = given["id"].to_numpy()
    coefficients = np.eye(len(given))
    sources, targets = (
        ids.searchsorted(shares[name].to_numpy()) for name in ("source", "target")
    )
    coefficients[targets, sources] -= shares["share"].to_numpy()
    return pa.table(
        {"id": ids, "mass": np.linalg.solve(coefficients, given["mass"].to_numpy())}
    )


def _total_mass(rows: DataFrame) -> float:
    return rows.agg(F.sum("mass")).first()[0] or 0.0


def _shortest_paths_by_joins(edges: DataFrame) -> DataFrame:
    not_self_loop = col("source") != col("target")
    direct = edges.filter(not_self_loop).select(
        "source", "target", col("weight").cast("double")
    )
    next_hops = materialize(direct.toDF("target", "next", "leg_cost"))
    paths = next_hops.toDF("source", "target", "cost").withColumn("improved", lit(True))

    while not (frontier := paths.filter("improved")).isEmpty():
        candidates = frontier.join(next_hops, "target").select(
            "source",
            col("next").alias("target"),
            (col("cost") + col("leg_cost")).alias("cost"),
        )
        known_paths = paths.select(
            "source", "target", "cost", col("cost").alias("known_cost")
        )
        is_improved = coalesce(F.min("cost") < F.min("known_cost"), lit(True))
        paths = materialize(
            known_paths.unionByName(
                candidates.filter(not_self_loop), allowMissingColumns=True
            )
            .groupBy("source", "target")
            .agg(F.min("cost").alias("cost"), is_improved.alias("improved"))
        )
    return paths.drop("improved")
