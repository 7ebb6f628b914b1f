"""K-means clustering of bins into operating regimes by speed and force."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presstrace.functions.numeric import clamp, is_finite
from presstrace.schema import TRACK_KEYS
from presstrace.workspace import checkpoint

_AXES = ("speed", "force")
# Initial centroids are fitted to a histogram of at most 129 x 129 cells: 8 per standard deviation, out to 8 sigma.
_CELLS_PER_DEVIATION = 8
_MAX_CELL_INDEX = 64
_KMEANS_RESTARTS = 16


def cluster_motion_regimes(
    features: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.002,
    max_iterations: int = 500,
) -> DataFrame:
    """Assign each bin with a finite speed ``v`` and force ``f`` a ``regime``, numbered from 0 by increasing force.

    Clustering uses the standardised logarithms of speed in mm/s and of force. Random initialisation would depend on
    partitioning, so the initial centroids come from the best clustering of a small histogram, making the result
    reproducible. Iterations over all bins then refine them until at most a ``tolerance`` fraction would be reassigned.

    Raises:
        RuntimeError: The clustering has not converged after ``max_iterations``.
    """
    bins = checkpoint(
        features.filter(is_finite("v", "f")).select(*TRACK_KEYS, "time", "v", "f")
    )
    points = _standardise(
        bins, dict(zip(_AXES, [F.log1p(1000 * F.col("v")), F.log1p("f")]))
    )
    histogram = _build_histogram(points)
    if not len(histogram):
        return bins.withColumn("regime", F.lit(0))
    centroids = _refine_centroids(
        points,
        _initialise_centroids(histogram[:, :-1], histogram[:, -1], num_clusters),
        tolerance,
        max_iterations,
    )
    return points.select(
        *bins.columns,
        _nearest_centroid(centroids[np.lexsort(centroids.T)])["regime"].alias("regime"),
    )


def _standardise(df: DataFrame, axes: dict[str, Column]) -> DataFrame:
    moments = df.agg(
        *(F.array(F.avg(axis), F.stddev_pop(axis)) for axis in axes.values())
    ).first()
    scaled = (
        (axis - mean) / stddev if stddev else F.lit(0.0)
        for axis, (mean, stddev) in zip(axes.values(), moments)
    )
    return df.withColumns(dict(zip(axes, scaled)))


def _build_histogram(points: DataFrame) -> np.ndarray:
    """Return the mean and count of the points in each non-empty cell, in a deterministic order."""
    cell = F.array(
        *(
            clamp(F.floor(F.col(axis) * _CELLS_PER_DEVIATION), _MAX_CELL_INDEX)
            for axis in _AXES
        )
    )
    cells = points.groupBy(cell).agg(*map(F.avg, _AXES), F.count("*")).collect()
    return np.array([row[1:] for row in sorted(cells)], dtype=float)


def _initialise_centroids(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ fits, using a fixed seed."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids, sampling_weights = cells[:0], weights
        for _ in range(num_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(
                        cells,
                        p=(
                            sampling_weights / sampling_weights.sum()
                            if sampling_weights.any()
                            else None
                        ),
                    ),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(100):
            previous_centroids = centroids.copy()
            assignments = squared_distances(centroids).argmin(axis=1)
            for regime in np.unique(assignments):
                centroids[regime] = np.average(
                    cells[assignments == regime],
                    axis=0,
                    weights=weights[assignments == regime],
                )
            if np.array_equal(previous_centroids, centroids):
                break
        return centroids

    def mean_squared_error(centroids: np.ndarray) -> float:
        return round(
            np.average(squared_distances(centroids).min(axis=1), weights=weights), 9
        )

    return min((fit() for _ in range(_KMEANS_RESTARTS)), key=mean_squared_error)


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points. An empty cluster is reseeded at the point farthest from its own centroid."""
    previous_centroids = None
    for _ in range(max_iterations):
        regime = F.col("nearest.regime")
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else regime != _nearest_centroid(previous_centroids)["regime"]
        )
        clusters = (
            points.withColumn("nearest", _nearest_centroid(centroids))
            .groupBy(regime)
            .agg(
                F.count("*").alias("points"),
                F.count_if(is_reassigned).alias("moved"),
                F.array(*map(F.avg, _AXES)).alias("mean"),
                F.max("nearest.distance").alias("reach"),
                F.greatest(*(F.max(axis) - F.min(axis) for axis in _AXES)).alias(
                    "extent"
                ),
            )
            .collect()
        )
        empty_cluster_ids = set(range(len(centroids))) - {
            cluster.regime for cluster in clusters
        }
        splittable_clusters = [cluster for cluster in clusters if cluster.extent > 0]
        if empty_cluster_ids and splittable_clusters:
            widest_cluster = max(
                splittable_clusters, key=lambda cluster: (cluster.reach, cluster.regime)
            )
            members = points.withColumn("nearest", _nearest_centroid(centroids)).filter(
                regime == widest_cluster.regime
            )
            previous_centroids, centroids[min(empty_cluster_ids)] = (
                None,
                members.agg(F.max(F.struct("nearest.distance", *_AXES))).first()[0][1:],
            )
            continue
        if previous_centroids is not None and sum(
            c.moved for c in clusters
        ) <= tolerance * sum(c.points for c in clusters):
            return previous_centroids
        previous_centroids = centroids.copy()
        for cluster in clusters:
            centroids[cluster.regime] = cluster.mean
    raise RuntimeError(f"the regimes have not settled after {max_iterations} passes")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and that centroid's index as ``regime``."""
    candidates = []
    for regime, centroid in enumerate(centroids.tolist()):
        speed_diff, force_diff = (
            F.col(axis) - value for axis, value in zip(_AXES, centroid)
        )
        candidates.append(
            F.struct(
                (speed_diff * speed_diff + force_diff * force_diff).alias("distance"),
                F.lit(regime).alias("regime"),
            )
        )
    return F.array_min(F.array(*candidates))
