"""k-means clustering over a vector column.

MLlib's implementation fails when its initialisation finds fewer distinct points than clusters,
which happens on heavily duplicated data. Here vectors are first deduplicated into weighted points.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from curbside.workspace import materialize, working_files

_SEED_DRAWS = 4
_SEED_RESTARTS = 5
_SEED_ITERATIONS = 10
_ROWS_PER_CHUNK = 2_048
# A sampling weight below this is rounding error: the point is already a centre.
_EPSILON = 1e-18


@working_files()
def k_means(
    rows: DataFrame,
    vector: str,
    k: int,
    seed: int = 0,
    max_passes: int = 20,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Return ``k`` cluster centres as matrix rows, or one per distinct vector if there are fewer.

    Initialisation samples candidates from all rows over several rounds, weighted by squared
    distance to earlier candidates (k-means||, Bahmani et al. 2012). Each iteration pre-aggregates
    cluster statistics per partition, so only partial sums are shuffled. Empty clusters are
    reseeded. Iteration stops once the relative reduction in squared error is at most ``tolerance``.

    ``rows`` must not be empty.
    """
    points = materialize(rows.groupBy(col(vector).alias("point")).count())
    candidates = _sample_candidates(points, None, 2 * k, seed)
    for _ in range(_SEED_DRAWS - 1):
        candidates = np.vstack(
            [candidates, *_sample_candidates(points, candidates, 2 * k, seed)]
        )
    centres = _seed_centres(_aggregate_cluster_stats(points, candidates), k, seed)

    for _ in range(max_passes):
        centres, improvement = _update_centres(
            centres, _aggregate_cluster_stats(points, centres)
        )
        reseeded = (
            _sample_candidates(points, centres, k - len(centres), seed)
            if len(centres) < k
            else []
        )
        if improvement <= tolerance and not len(reseeded):
            break
        centres = np.vstack([centres, *reseeded])
    return centres


def nearest_centre(vector: Column | str, centres: np.ndarray) -> Column:
    """Return the index of the row in ``centres`` that is closest to ``vector``."""

    @arrow_udf("int")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_clusters(as_matrix(vectors), centres), pa.int32())

    return predict_cluster(vector)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    lengths = vectors.value_lengths().unique()
    if len(lengths) > 1:
        raise ValueError(f"Vectors must have one length, not {lengths.to_pylist()}")
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    chunks = np.split(points, range(_ROWS_PER_CHUNK, len(points), _ROWS_PER_CHUNK))
    return np.concatenate(
        [(half_sq_norms - chunk @ centres.T).argmin(axis=1) for chunk in chunks]
    )


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[_assign_clusters(points, centres)]) ** 2).sum(axis=1)


def _sample_candidates(
    points: DataFrame, centres: np.ndarray | None, n_samples: int, seed: int
) -> np.ndarray:
    """Sample up to ``n_samples`` points without replacement.

    Points are weighted by count times squared distance to the nearest centre, or by count alone if
    ``centres`` is None.
    """

    @arrow_udf("double")
    def min_sq_distance(vectors: pa.Array) -> pa.Array:
        return pa.array(_min_squared_distances(as_matrix(vectors), centres))

    weight = col("count") * (1 if centres is None else min_sq_distance("point"))
    # Weighted sampling: divide each weight by an exponential variate and take the highest priorities.
    point_hash = xxhash64(
        lit(seed), lit(0 if centres is None else len(centres)), "point"
    )
    priority = weight / -log((shiftrightunsigned(point_hash, 12) + 0.5) / 2**52)
    sampled = (
        points.select("point", priority.alias("speed"))
        .orderBy(desc("speed"))
        .take(n_samples)
    )
    return np.array([row.point for row in sampled if row.speed > _EPSILON])


def _compute_cluster_stats(
    points: np.ndarray, counts: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per cluster: point count, sum of squared errors, then coordinate sums."""
    clusters = _assign_clusters(points, centres)
    errors = ((points - centres[clusters]) ** 2).sum(axis=1)
    columns = (counts * values for values in (1, errors, *points.T))
    return np.column_stack(
        [np.bincount(clusters, values, len(centres)) for values in columns]
    )


def _update_centres(centres: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the means of the non-empty clusters and the relative reduction in squared error."""
    is_nonempty = stats[:, 0] > 0
    counts, errors, sums = np.hsplit(stats[is_nonempty], [1, 2])
    means = sums / counts
    return means, (counts * (means - centres[is_nonempty]) ** 2).sum() / max(
        errors.sum(), 1e-12
    )


def _seed_centres(stats: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the best centres from several k-means++ runs on the candidate cluster means."""
    stats = stats[stats[:, 0] > 0]
    rng = np.random.default_rng(seed)
    runs = []
    counts = stats[:, 0]
    points = stats[:, 2:] / stats[:, :1]
    for _ in range(_SEED_RESTARTS):
        initial_centres = []
        sq_distances = np.inf
        weights = counts
        while len(initial_centres) < k and weights.any():
            initial_centres.append(rng.choice(points, p=weights / weights.sum()))
            sq_distances = np.minimum(
                sq_distances, ((points - initial_centres[-1]) ** 2).sum(axis=1)
            )
            weights = counts * sq_distances
        centres = np.array(initial_centres)
        for _ in range(_SEED_ITERATIONS):
            centres, _ = _update_centres(
                centres, _compute_cluster_stats(points, counts, centres)
            )
        runs.append(centres)
    return min(
        runs, key=lambda centres: counts @ _min_squared_distances(points, centres)
    )


def _aggregate_cluster_stats(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Aggregate :func:`_compute_cluster_stats` across all partitions of ``points``."""
    shape = (len(centres), centres.shape[1] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(shape)
        for batch in batches:
            stats += _compute_cluster_stats(
                as_matrix(batch["point"]), batch["count"].to_numpy(), centres
            )
        cluster, stat_idx = np.nonzero(stats)
        yield pa.record_batch(
            {"cluster": cluster, "place": stat_idx, "total": stats[cluster, stat_idx]}
        )

    merged = (
        points.mapInArrow(aggregate_partition, "cluster long, place long, total double")
        .groupBy("cluster", "place")
        .sum("total")
        .toArrow()
    )
    cluster, stat_idx, total = (column.to_numpy() for column in merged.columns)
    stats = np.zeros(shape)
    stats[cluster, stat_idx] = total
    return stats
