"""Inverted file (IVF) index that partitions passages into cells of similar vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, count, explode, lit, sqrt

from curbside.functions.vectors import squared_distance, unit_length
from curbside.operators.clustering import k_means, nearest_centre
from curbside.operators.joins import broadcast_if_small
from curbside.operators.pruning import build_value_filter
from curbside.operators.similarity import CELL, EMBEDDING, find_nearest_neighbours
from curbside.retrieval.search import DEFAULT_HITS, with_usable_vectors
from curbside.sinks.tables import read_table, store
from curbside.workspace import materialize

# Centroids are serialized with every task. This limit affects search speed, never results.
MAX_CELLS = 4_096
# Larger than the rounding precision at which two scores are treated as equal.
_SCORE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class CellIndex:
    """IVF index stored in ``<name>_centres`` and the cell-partitioned ``<name>_passages``."""

    name: str
    dimensions: int

    def build(self, passages: DataFrame, cells: int = 16, seed: int = 0) -> DataFrame:
        """Cluster the unit vectors with k-means, overwrite both tables and return the passages.

        Each passage stores its ``squared_distance`` to the centroid (mean vector) of its cell.
        A good value for ``cells`` is roughly the square root of the number of passages.
        """
        if not 2 <= cells <= MAX_CELLS:
            raise ValueError(f"An index has from 2 to {MAX_CELLS} cells, not {cells}")
        valid_passages = with_usable_vectors(passages, self.dimensions)
        clustered = _with_cells(valid_passages, cells, seed)

        centroid = array(*[avg(col("_unit")[i]) for i in range(self.dimensions)])
        centroids = materialize(clustered.groupBy(CELL).agg(centroid.alias("centre")))
        distance = squared_distance(col("_unit"), col("centre")).alias(
            "squared_distance"
        )
        with_centroids = clustered.join(broadcast_if_small(centroids), CELL)
        with_distances = with_centroids.select(*valid_passages.columns, distance, CELL)
        stored_passages = store(
            with_distances, f"{self.name}_passages", partition_by=[CELL]
        )

        radius = sqrt(F.max("squared_distance")).alias("radius")
        cell_stats = stored_passages.groupBy(CELL).agg(
            count("*").alias("passages"), radius
        )
        store(centroids.join(cell_stats, CELL), f"{self.name}_centres")
        return stored_passages

    def search(self, prompts: DataFrame, k: int = DEFAULT_HITS) -> DataFrame:
        """Return the top ``k`` passages for each prompt, probing only candidate cells.

        A first pass over the nearest cells gives an upper bound on the ``k``-th nearest distance.
        No passage is closer than the distance to its centroid minus the cell radius, so cells
        beyond the bound are pruned with no loss of recall at any index size. Cells that no prompt
        probes are not read.
        """
        spark = prompts.sparkSession
        cells = _CellCentres(
            read_table(spark, f"{self.name}_centres").toArrow(), self.dimensions
        )
        passages = read_table(spark, f"{self.name}_passages").drop("squared_distance")
        queries = with_usable_vectors(prompts, self.dimensions).select(
            "prompt_id", EMBEDDING
        )

        def probe_cells(queries: DataFrame, radius: Column) -> DataFrame:
            cell_id = explode(
                cells.within(unit_length(col(EMBEDDING)), radius, k)
            ).alias(CELL)
            probes = materialize(queries.select("prompt_id", EMBEDDING, cell_id))
            candidates = passages.filter(build_value_filter(probes, col(CELL)))
            return find_nearest_neighbours(
                probes, candidates, k, "prompt_id", ["passage_id"]
            )

        initial_hits = probe_cells(queries, lit(-np.inf))
        min_scores = initial_hits.groupBy("prompt_id").agg(
            F.min("score").alias("score")
        )
        search_radius = sqrt(2 - 2 * col("score") + _SCORE_TOLERANCE)
        return probe_cells(queries.join(min_scores, "prompt_id"), search_radius)


def _with_cells(passages: DataFrame, cells: int, seed: int) -> DataFrame:
    """Add each passage's normalized ``_unit`` vector and its k-means cell assignment."""
    normalized = materialize(passages.withColumn("_unit", unit_length(col(EMBEDDING))))
    if normalized.isEmpty():
        return normalized.withColumn(CELL, lit(0))
    centroids = k_means(normalized, "_unit", cells, seed)
    return materialize(normalized.withColumn(CELL, nearest_centre("_unit", centroids)))


class _CellCentres:
    """In-memory copy of the centroid table, which has at most ``MAX_CELLS`` rows."""

    def __init__(self, centroids: pa.Table, dimensions: int):
        self.points = np.array(centroids["centre"].to_pylist()).reshape(-1, dimensions)
        self.numbers, self.sizes, self.radii = (
            centroids[name].to_numpy() for name in (CELL, "passages", "radius")
        )

    def within(
        self, unit_vector: Column, search_radius: Column, min_passages: int
    ) -> Column:
        """Return the IDs of the cells to probe for a query vector.

        Includes every cell that overlaps ``search_radius``, plus enough of the nearest cells to
        cover ``min_passages`` passages.
        """

        def select_cells(vector: np.ndarray, radius: float) -> np.ndarray:
            distances = np.linalg.norm(self.points - vector, axis=1)
            mask = distances - self.radii <= radius
            order = np.argsort(distances)
            mask[
                order[: np.cumsum(self.sizes[order]).searchsorted(min_passages) + 1]
            ] = True
            return self.numbers[mask]

        @arrow_udf("array<int>")
        def select_cells_udf(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            cell_ids = map(
                select_cells, vectors.to_numpy(zero_copy_only=False), radii.to_pylist()
            )
            return pa.array(cell_ids, pa.list_(pa.int32()))

        return select_cells_udf(unit_vector, search_radius)
