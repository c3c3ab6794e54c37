"""Cluster symbols into risk classes using k-means on market beta and volatility.

K-means is sensitive to initialisation, and sampling the initial centroids from rows would depend on partitioning.
Instead, multiple restarts run on a fixed-size histogram, and the best centroids are refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kronefolio.market.returns import market_sensitivity
from kronefolio.sinks.scratch import materialize

# Histogram cells are 0.25 standard deviations wide and extend to +/-8, giving a grid of at most 65 x 65.
_CELLS_PER_STDDEV = 4
_GRID_EXTENT = 8

_NUM_RESTARTS = 30
MAX_ITERATIONS = 300

# Refinement has converged when at most this fraction of the points is reassigned in an iteration.
_CONVERGENCE_TOLERANCE = 0.005


def cluster_symbols(returns: DataFrame, clusters: int = 6) -> DataFrame:
    """Assign a ``cluster`` to each symbol with a market fit, numbered from 1 by ascending mean volatility."""
    fits = (
        market_sensitivity(returns)
        .filter("r_squared IS NOT NULL")
        .select("symbol", "beta", "volatility")
    )
    return assign_risk_classes(materialize(fits, "market-fits"), clusters)


def assign_risk_classes(
    fits: DataFrame, clusters: int, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster materialized rows by ``beta`` and log ``volatility``, both standardised.

    Raises ``RuntimeError`` if the clusters do not converge within ``max_steps`` iterations.
    """
    points = _standardise(fits, x=F.col("beta"), y=F.log("volatility"))
    cells = _histogram(points)
    if not len(cells):
        return fits.withColumn("cluster", F.lit(None).cast("int"))
    centroids, volatilities = _refine_centroids(
        points, _initialise_centroids(cells, clusters), max_steps
    )
    return points.select(
        *fits.columns,
        (_nearest_centroid(centroids[np.argsort(volatilities)]) + 1).alias("cluster"),
    )


def _standardise(df: DataFrame, **features: Column) -> DataFrame:
    stats = (
        F.array(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
        for x in features.values()
    )
    scaled = {
        name: (feature - mean) / stddev if stddev else F.lit(0.0)
        for (name, feature), (mean, stddev) in zip(
            features.items(), df.select(*stats).first()
        )
    }
    return df.withColumns(scaled)


def _histogram(points: DataFrame) -> np.ndarray:
    """Return the mean x, mean y and point count of each non-empty grid cell."""
    cell_exprs = [
        f"floor(greatest(least({axis}, {_GRID_EXTENT}), -{_GRID_EXTENT}) * {_CELLS_PER_STDDEV})"
        for axis in "xy"
    ]
    cells = points.groupBy(*map(F.expr, cell_exprs)).agg(
        F.avg("x"), F.avg("y"), F.count("*")
    )
    return np.array([row[2:] for row in sorted(cells.collect())]).round(9)


def _initialise_centroids(cells: np.ndarray, clusters: int) -> np.ndarray:
    """Run weighted k-means on the histogram with seeded k-means++ restarts and return the lowest-inertia centroids."""
    coords, weights = cells[:, :2], cells[:, 2]
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = coords[:0], weights
        while len(centroids) < clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            prev_centroids = centroids
            centroids = (
                member_weights @ coords / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    candidates = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points, one aggregation per step. Return the centroids and their mean volatility."""
    prev_centroids, volatilities = centroids, None
    for step in range(max_steps):
        reassigned = F.count_if(_nearest_centroid(prev_centroids) != F.col("cluster"))
        by_cluster = points.withColumn("cluster", _nearest_centroid(centroids)).groupBy(
            "cluster"
        )
        rows = by_cluster.agg(
            F.count("*"), reassigned, F.avg("volatility"), F.avg("x"), F.avg("y")
        ).collect()
        cluster_ids, sizes, reassigned_counts, mean_volatility, *means = np.array(
            sorted(rows)
        ).T
        if step and reassigned_counts.sum() <= _CONVERGENCE_TOLERANCE * sizes.sum():
            return prev_centroids, volatilities
        prev_centroids = centroids[cluster_ids.astype(int)]
        volatilities = mean_volatility
        centroids = np.column_stack(means).round(9)
    raise RuntimeError(f"the clusters did not settle in {max_steps} steps")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = (
        f"struct(hypot(x - ({x!r}d), y - ({y!r}d)), {index})"
        for index, (x, y) in enumerate(centroids.tolist())
    )
    return F.expr(f"array_min(array({', '.join(distances)})).col2")
