"""Cluster stocks by curve shape, using k-means on their two median premiums.

K-means is sensitive to initialisation, and restarts on the full dataset are expensive. Spark first
aggregates the points into a fixed-size grid, on which the restarts run. The best result is then refined
on all points, with one aggregation per iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    isnotnull,
    lit,
    median,
    percentile_approx,
    size,
    struct,
)

from rollwatch.staging import stage

_FEATURE_COLUMNS = ("median_next", "median_far")

# Each feature is binned at this many quantiles (for dense regions) and as many evenly spaced values (for outliers).
# The grid therefore has at most 65 x 65 cells, regardless of the number of stocks.
_GRID_BINS = 32
_NUM_RESTARTS = 24
_SEED = 7

# Refinement has converged once every centre is within this tolerance of its cluster's mean.
_TOLERANCE = 1e-3


def curve_shapes(history: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute each stock's median premiums over days where both are non-null, requiring at least ``min_days``."""
    medians = [
        median(premium).alias(feature)
        for premium, feature in zip(("next_current", "far_next"), _FEATURE_COLUMNS)
    ]
    complete = history.filter(isnotnull("next_current") & isnotnull("far_next"))
    shapes = (
        complete.repartition("symbol")
        .groupBy("symbol")
        .agg(*medians, count("*").alias("days"))
    )
    return shapes.filter(col("days") >= min_days).drop("days")


def cluster_shapes(shapes: DataFrame, k: int = 4) -> DataFrame:
    """Assign each shape to its nearest centre. Clusters are never empty, so there may be fewer than ``k``."""
    points = stage(shapes)
    cell_means, weights = _grid_summary(points)
    centres = (
        _refine_centres(points, _initialise_centres(cell_means, weights, k), k)
        if len(cell_means)
        else np.zeros((1, 2))
    )
    return points.withColumn("nearest", _nearest(centres)).select(
        *points.columns,
        "nearest.cluster_id",
        "nearest.center_next",
        "nearest.center_far",
    )


def _grid_summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty grid cell."""
    probabilities = np.linspace(0, 1, _GRID_BINS).tolist()
    quantiles = points.agg(
        *[
            percentile_approx(feature, probabilities, 1000)
            for feature in _FEATURE_COLUMNS
        ]
    ).first()
    if quantiles[0] is None:
        return np.empty((0, 2)), np.empty(0)

    def assign_bin(feature: str, feature_quantiles: list[float]) -> Column:
        bin_edges = np.union1d(
            feature_quantiles,
            np.linspace(feature_quantiles[0], feature_quantiles[-1], _GRID_BINS),
        ).tolist()
        return size(F.filter(lit(bin_edges), lambda edge: edge < col(feature))).alias(
            f"{feature}_cell"
        )

    cells = sorted(
        points.groupBy(*map(assign_bin, _FEATURE_COLUMNS, quantiles))
        .agg(_mean(), count("*").alias("size"))
        .collect()
    )
    return np.array([row["mean"] for row in cells]), np.array(
        [row["size"] for row in cells], dtype=float
    )


def _initialise_centres(
    cell_means: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means++ runs on the grid."""
    rng = np.random.default_rng(_SEED)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cell_means[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> tuple[float, np.ndarray]:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cell_means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        cost = np.inf
        while (
            new_cost := weights @ (distances := squared_distances(centres)).min(axis=1)
        ) < cost:
            labels = distances.argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            cost = new_cost
            centres = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        return cost, centres

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)), key=lambda result: result[0]
    )[1]


def _refine_centres(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm on all points. While there are fewer than ``k`` clusters, split one with distinct points."""
    extremes = [
        F.min(array(*_FEATURE_COLUMNS)).alias("least"),
        F.max(array(*_FEATURE_COLUMNS)).alias("greatest"),
    ]
    while True:
        cluster_id = _nearest(centres)["cluster_id"].alias("cluster_id")
        clusters = sorted(points.groupBy(cluster_id).agg(_mean(), *extremes).collect())
        means = np.array([cluster["mean"] for cluster in clusters])
        cluster_to_split = next(
            (
                cluster
                for cluster in clusters
                if cluster["least"] != cluster["greatest"]
            ),
            None,
        )
        if len(clusters) < k and cluster_to_split:
            other_means = [
                cluster["mean"]
                for cluster in clusters
                if cluster is not cluster_to_split
            ]
            means = np.array(
                [*other_means, cluster_to_split["least"], cluster_to_split["greatest"]]
            )
        if means.shape == centres.shape and np.allclose(
            means, centres, rtol=1e-12, atol=_TOLERANCE
        ):
            return centres
        centres = means


def _mean() -> Column:
    return array(*map(avg, _FEATURE_COLUMNS)).alias("mean")


def _nearest(centres: np.ndarray) -> Column:
    """Return the nearest centre as a struct of squared distance, cluster ID and coordinates."""

    def build_candidate(cluster_id: int, x: float, y: float) -> Column:
        dx = col(_FEATURE_COLUMNS[0]) - x
        dy = col(_FEATURE_COLUMNS[1]) - y
        return struct(
            (dx * dx + dy * dy).alias("distance"),
            lit(cluster_id).alias("cluster_id"),
            lit(x).alias("center_next"),
            lit(y).alias("center_far"),
        )

    return array_min(
        array(*[build_candidate(i, x, y) for i, (x, y) in enumerate(centres.tolist())])
    )
