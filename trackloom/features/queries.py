"""Named queries on the audio features in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trackloom.features import coverage, playlists, profile, responses
from trackloom.sources.folder import read_table


def missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of stored tracks that have no features."""
    return coverage.missing_features(*_entries_and_features(spark, data_dir))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored tracks with features and the requests needed to fetch the rest."""
    return coverage.feature_coverage(*_entries_and_features(spark, data_dir))


def feature_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tracks without features to request batches of 100 ids."""
    return coverage.feature_request_batches(*_entries_and_features(spark, data_dir))


def enrich_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join entries to their audio features."""
    return coverage.enrich_entries(*_entries_and_features(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored response for each requested id, with its source batch."""
    batches = read_table(spark, data_dir, "feature_batches")
    return responses.get_latest_responses(responses.explode_batch_responses(batches))


def failed_feature_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature requests that failed or received an incomplete response."""
    return responses.failed_batches(read_table(spark, data_dir, "feature_batches"))


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features for each track in the checkpoint files."""
    checkpoints = read_table(spark, data_dir, "feature_checkpoints")
    return responses.get_latest_checkpoint_features(
        responses.explode_checkpoint_features(checkpoints)
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means and the tempo range, counting each track once."""
    return profile.feature_summary(read_table(spark, data_dir, "audio_features"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tempo, energy, mood and key, weighted by how often each track was added."""
    return profile.feature_profile(*_entries_and_features(spark, data_dir))


def tempo_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of tracks in each of six tempo bands."""
    return profile.tempo_bands(read_table(spark, data_dir, "audio_features"))


def tempo_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin tempo histogram."""
    return profile.tempo_histogram(read_table(spark, data_dir, "audio_features"))


def mood_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count, percentage and mean tempo of each energy/valence quadrant."""
    return profile.mood_quadrants(read_table(spark, data_dir, "audio_features"))


def mood_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track count and mean tempo per cell of a 20x20 energy/valence grid."""
    return profile.mood_map(read_table(spark, data_dir, "audio_features"))


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of tracks in each musical key."""
    return profile.key_distribution(read_table(spark, data_dir, "audio_features"))


def playlist_musical_dna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playlists by mean audio features and top genre."""
    return playlists.playlist_musical_dna(
        *_entries_and_features(spark, data_dir),
        read_table(spark, data_dir, "artist_genres")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of track duration and tempo per playlist."""
    return playlists.approx_feature_quantiles(*_entries_and_features(spark, data_dir))


def _entries_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracks"), read_table(
        spark, data_dir, "audio_features"
    )
