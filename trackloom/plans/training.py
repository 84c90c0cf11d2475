"""Jobs that train and apply a model, then save the model and its evaluation metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackloom.concurrency import run_concurrently
from trackloom.models import estimates, favorites, moods, recommendations
from trackloom.sources import schemas
from trackloom.sources.formats import JSON_LINES
from trackloom.sources.readers import read_entries, read_features, read_records
from trackloom.sources.scratch import materialize
from trackloom.sources.tables import OutputFolder


class MoodClusterResult(NamedTuple):
    """The tables written by ``learn_mood_clusters``."""

    tracks: DataFrame
    clusters: DataFrame


class FavoriteScoringResult(NamedTuple):
    """The tables written by ``learn_favorites``."""

    scores: DataFrame
    model: DataFrame
    quality: DataFrame


class FeatureEstimationResult(NamedTuple):
    """The tables written by ``estimate_missing_features``."""

    estimates: DataFrame
    errors: DataFrame


class RecommendationResult(NamedTuple):
    """The tables written by ``recommend_tracks``."""

    suggestions: DataFrame
    quality: DataFrame


def learn_mood_clusters(
    spark: SparkSession, features: str, output: str, *, clusters: int = 8
) -> MoodClusterResult:
    """Cluster tracks by audio features and save each cluster's centroid and size."""
    folder = OutputFolder(spark, output)
    assignments = moods.assign_clusters(read_features(spark, features), clusters)
    centroids = folder.table("clusters").replace(moods.compute_centroids(assignments))
    return MoodClusterResult(
        folder.table("tracks").replace(
            moods.compute_centroid_distances(assignments, centroids)
        ),
        centroids,
    )


def learn_favorites(
    spark: SparkSession, entries: str, features: str, output: str
) -> FavoriteScoringResult:
    """Train a model to predict favorites (repeated tracks) from audio features; score all tracks."""
    folder = OutputFolder(spark, output)
    tracks = favorites.labelled_tracks(
        read_entries(spark, entries), read_features(spark, features)
    )
    tracks = materialize(tracks, "labelled-tracks")
    model = favorites.fit_favorite_model(tracks)

    scores = tracks.select("id", "split", "is_favorite", model.score().alias("score"))
    params = {"intercept": model.intercept, **model.coefficients}
    model_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in params.items())
    )
    return FavoriteScoringResult(
        *run_concurrently(
            spark,
            lambda: folder.table("scores").replace(scores),
            lambda: folder.table("model").replace(model_df),
            lambda: folder.export("quality", JSON_LINES).replace(
                favorites.evaluate_holdout(scores)
            ),
        )
    )


def load_favorite_model(spark: SparkSession, output: str) -> favorites.FavoriteModel:
    """Load the model that ``learn_favorites`` saved in ``output``, for scoring other tracks."""
    params = OutputFolder(spark, output).table("model").read().first().asDict()
    return favorites.FavoriteModel(params.pop("intercept"), params)


def estimate_missing_features(
    spark: SparkSession, entries: str, features: str, artist_genres: str, output: str
) -> FeatureEstimationResult:
    """Impute energy, valence and tempo for tracks without features, writing to a separate table.

    RMSE is computed on a holdout set of tracks with known features.
    """
    folder = OutputFolder(spark, output)
    observed_features = read_features(spark, features)
    genres = read_records(spark, artist_genres, schemas.ARTIST_GENRES)
    tracks = estimates.described_tracks(
        read_entries(spark, entries), observed_features, genres
    )
    predictions = folder.table("estimates").replace(
        estimates.estimate_features(materialize(tracks, "described-tracks"))
    )
    errors = estimates.compute_holdout_rmse(predictions, observed_features)
    return FeatureEstimationResult(
        predictions, folder.export("errors", JSON_LINES).replace(errors)
    )


def recommend_tracks(
    spark: SparkSession, entries: str, output: str, *, per_playlist: int = 10
) -> RecommendationResult:
    """Write track recommendations for every playlist to a separate table and report the hit rate.

    The latest track of each playlist with at least five tracks is held out. Recommending that
    track counts as a hit.
    """
    folder = OutputFolder(spark, output)
    join_keys = recommendations.PLACEMENT_KEYS
    entries_df = read_entries(spark, entries)
    placements = recommendations.placements(entries_df)
    holdout = materialize(recommendations.get_latest_tracks(placements), "held-out")
    training = placements.join(holdout, join_keys, "left_anti")
    labelled_suggestions = (
        recommendations.generate_recommendations(
            training, per_playlist, census=entries_df
        )
        .join(holdout.withColumn("is_hit", lit(True)), join_keys, "left")
        .select("playlist_source", "rank", "id", "is_hit")
        .fillna(False)
    )
    suggestions = folder.table("suggestions").replace(labelled_suggestions)
    metrics = recommendations.hit_rate(suggestions, holdout)
    return RecommendationResult(
        suggestions, folder.export("quality", JSON_LINES).replace(metrics)
    )
