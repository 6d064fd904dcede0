"""K-means with multiple restarts to reduce sensitivity to initialisation.

A single run of Lloyd's algorithm can converge to a poor local optimum, and restarts over a large
table are expensive. The table is therefore summarised as a few dozen weighted points, the restarts
run on that summary, and the best result is refined over all rows until convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, lit, max_by, sqrt, struct

SUMMARY_POINTS_PER_CLUSTER = 16
NUM_RESTARTS = 64


def fit_centres(points_df: DataFrame, k: int, seed: int = 7) -> list[tuple[float, ...]]:
    """Return the sorted centres of ``k`` non-empty clusters, or the distinct points if there are fewer than ``k``.

    Every column of ``points_df`` is treated as a feature. The input is scanned several times.
    """
    distinct_points = points_df.distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(map(tuple, distinct_points))
    kmeans = KMeans(k=k * SUMMARY_POINTS_PER_CLUSTER, initSteps=4, maxIter=2, seed=seed)
    model = kmeans.fit(
        points_df.select(array_to_vector(array(points_df.columns)).alias("features"))
    )
    summary_points = np.array(model.clusterCenters())
    initial_centres = _best_initial_centres(
        summary_points,
        np.array(model.summary.clusterSizes[: len(summary_points)]),
        k,
        seed,
    )
    return sorted(map(tuple, _refine_centres(points_df, initial_centres.tolist(), k)))


def nearest_centre(
    feature_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return a ``(distance, cluster)`` struct for the nearest centre, breaking ties by lowest cluster index."""
    candidates = [
        struct(
            sqrt(
                sum(
                    (col(name) - value) ** 2
                    for name, value in zip(feature_cols, centre, strict=True)
                )
            ),
            lit(cluster_id),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    return array_min(
        array(candidates).cast("array<struct<distance: double, cluster: int>>")
    )


def _refine_centres(
    points_df: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm with one aggregation per iteration, reseeding an empty cluster at the farthest point."""
    while True:
        assigned_df = points_df.withColumn(
            "nearest", nearest_centre(points_df.columns, centres)
        )
        cluster_rows = sorted(
            assigned_df.groupBy("nearest.cluster").avg(*points_df.columns).collect()
        )
        means = [list(row[1:]) for row in cluster_rows]
        if len(means) < k:
            means.append(
                list(
                    assigned_df.agg(
                        max_by(struct(points_df.columns), "nearest.distance")
                    ).first()[0]
                )
            )
        elif np.allclose(means, centres, rtol=1e-12):
            return means
        centres = means


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    points, weights = points[weights > 0], weights[weights > 0]
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    candidates = [
        _run_local_lloyd(
            points, weights, _init_kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(NUM_RESTARTS)
    ]
    return min(
        candidates,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres with k-means++, in proportion to weight times squared distance to the nearest chosen centre."""
    centre_indices, sampling_weights = [], weights
    for _ in range(k):
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centre_indices]
        ).min(axis=1)
    return points[centre_indices]


def _run_local_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    labels = None
    while not np.array_equal(
        labels, new_labels := _squared_distances(points, centres).argmin(axis=1)
    ):
        labels = new_labels
        centres = np.array(
            [
                np.average(points[labels == n], 0, weights[labels == n])
                for n in np.unique(labels)
            ]
        )
    return centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
