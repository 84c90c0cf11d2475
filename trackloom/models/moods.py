"""Cluster tracks by audio features into finer-grained moods than the four fixed quadrants."""

from functools import partial

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt

from trackloom.concurrency import run_concurrently

# These features range from 0 to 1, so they are comparable without scaling.
SCORE_COLUMNS = (
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)

# Spark's default solver fails if there are fewer distinct points than clusters.
_KMEANS_PARAMS = {
    "solver": "row",
    "maxIter": 50,
    "tol": 0.005,
    "predictionCol": "cluster",
}


def assign_clusters(
    features: DataFrame, num_clusters: int = 8, num_runs: int = 3
) -> DataFrame:
    """Assign a k-means ``cluster`` to each track, dropping tracks with missing scores.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` models is used.
    """
    tracks = features.select("track_id", *SCORE_COLUMNS).dropna()
    if tracks.isEmpty():
        return tracks.withColumn("cluster", lit(0))
    feature_vector = array_to_vector(array(*SCORE_COLUMNS)).alias("features")
    train_df = tracks.select(feature_vector).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        estimators = [
            KMeans(k=num_clusters, seed=seed, **_KMEANS_PARAMS)
            for seed in range(num_runs)
        ]
        fit_tasks = (partial(estimator.fit, train_df) for estimator in estimators)
        models = run_concurrently(features.sparkSession, *fit_tasks)
    finally:
        train_df.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(tracks.select("*", feature_vector)).drop("features")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the ``size`` and mean scores of each cluster."""
    return assignments.groupBy("cluster").agg(
        count("*").alias("size"),
        *(avg(score).alias(f"mean_{score}") for score in SCORE_COLUMNS),
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each track's Euclidean ``distance`` to its centroid; larger means less typical."""
    squared_distance = sum(
        (col(score) - col(f"mean_{score}")) ** 2 for score in SCORE_COLUMNS
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        "track_id", "cluster", sqrt(squared_distance).alias("distance")
    )
