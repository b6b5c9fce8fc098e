"""Cluster symbols by trading profile using k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.metrics import to_hundredths
from closebook.operators.bars import bars_with_non_null_return
from closebook.runtime import materialize

PROFILE_COLUMNS = ("mean_return", "volatility", "log_volume")
FINE_CLUSTERS_PER_GROUP = 40
KMEANS_RESTARTS = 100
MAX_LLOYD_ITERATIONS = 10

_SCALED_COLUMNS = [f"{name}_scaled" for name in PROFILE_COLUMNS]
# Differences beyond this precision are floating-point noise caused by summation order.
_DECIMALS = 10
_CONVERGENCE_TOLERANCE = 1e-2


def build_trading_profiles(bars: DataFrame, min_bars: int = 60) -> DataFrame:
    """Compute mean return, volatility and mean log volume for symbols with enough traded bars."""
    traded_bars = bars_with_non_null_return(bars).where(F.col("volume") > 0)
    profiles = traded_bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        (F.avg(to_hundredths(F.col("daily_return_pct"))) / 100).alias("mean_return"),
        F.stddev_samp("daily_return_pct").alias("volatility"),
        F.avg(F.log("volume")).alias("log_volume"),
    )
    return profiles.where(F.col("bars") >= min_bars).drop("bars")


def with_cluster(profiles: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Add a zero-based ``cluster_no`` by running k-means on the standardised features.

    A single k-means run often converges to a poor local optimum, and restarts on the full dataset
    are expensive. MLlib therefore first reduces the symbols to a fixed number of fine clusters.
    The restarts run on their weighted centroids, and the best result is refined on all symbols.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", F.lit(0))
    points = _standardise_profiles(profiles)
    vectors = VectorAssembler(
        inputCols=_SCALED_COLUMNS, outputCol="features"
    ).transform(points)
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=k * FINE_CLUSTERS_PER_GROUP, initSteps=k, maxIter=2, solver="row", seed=seed
    )
    fine_clusters = kmeans.fit(vectors).transform(vectors)
    centroids = _refine_centroids(
        points,
        _fit_weighted_kmeans(
            *_compute_centroids(fine_clusters, F.col("prediction")), k, seed
        ),
    )
    return points.select(
        *profiles.columns, _nearest_centroid(centroids).alias("cluster_no")
    )


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points, stopping on convergence or before a cluster empties."""
    next_centroids = centroids
    for _ in range(MAX_LLOYD_ITERATIONS):
        means, _ = _compute_centroids(points, _nearest_centroid(next_centroids))
        if len(means) < len(next_centroids):
            break
        centroids, next_centroids = next_centroids, means
        if np.abs(next_centroids - centroids).max() < _CONVERGENCE_TOLERANCE:
            break
    return centroids


def _standardise_profiles(profiles: DataFrame) -> DataFrame:
    features = [F.round(name, _DECIMALS) for name in PROFILE_COLUMNS]
    stddev_exprs = [
        F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
        for feature in features
    ]
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, features)), F.array(*stddev_exprs)
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    return profiles.withColumns(dict(zip(_SCALED_COLUMNS, scaled)))


def _compute_centroids(
    points: DataFrame, cluster: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid and size of each non-empty cluster, ordered by cluster number."""
    cluster_stats = (
        points.groupBy(cluster)
        .agg(F.count("*"), *map(F.avg, _SCALED_COLUMNS))
        .collect()
    )
    stats_matrix = np.array(sorted(cluster_stats), dtype=float)
    return stats_matrix[:, 2:], stats_matrix[:, 1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    candidates = []
    for cluster_no, centroid in enumerate(centroids.tolist()):
        diffs = [F.col(name) - value for name, value in zip(_SCALED_COLUMNS, centroid)]
        distance = sum(diff * diff for diff in diffs)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_no).alias("number"))
        )
    return F.array_min(F.array(*candidates))["number"]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from repeated weighted k-means runs on a small dataset.

    Uses k-means++ initialisation (Arthur and Vassilvitskii, 2007).
    """
    rng = np.random.default_rng(seed)
    k = min(k, len(points))

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> tuple[float, np.ndarray]:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < k:
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        best = np.inf, centroids
        while True:
            distances = squared_distances(centroids)
            member_weights = (
                distances.argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            cost = weights @ distances.min(axis=1)
            if cost >= best[0] or not member_weights.any(axis=1).all():
                return best
            best = cost, centroids
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )

    return min(
        (fit_once() for _ in range(KMEANS_RESTARTS)), key=lambda result: result[0]
    )[1]
