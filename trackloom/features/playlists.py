"""Audio feature statistics per playlist, weighted by how often each track was added."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, percentile_approx

from trackloom.library.genres import top_genres
from trackloom.operators.skew import salted_join

_AVERAGED_MEASURES = ("tempo", "energy", "danceability", "valence")
_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def playlist_musical_dna(
    entries: DataFrame, features: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Compute each playlist's top genre and mean tempo, energy, danceability and valence."""
    measures = features.select(
        col("track_id").alias("id"), lit(1).alias("found"), *_AVERAGED_MEASURES
    )
    playlist_stats = (
        salted_join(
            entries.select("id", "playlist_source"),
            measures,
            ["id"],
            "left",
            census=entries,
        )
        .groupBy("playlist_source")
        .agg(
            count("*").alias("entries"),
            count("found").alias("with_features"),
            *(avg(measure).alias(f"avg_{measure}") for measure in _AVERAGED_MEASURES),
        )
    )
    genres = top_genres(entries, artist_genres)
    return playlist_stats.join(genres, "playlist_source", "left").fillna(
        {"top_genre_entries": 0}
    )


def approx_feature_quantiles(
    entries: DataFrame, features: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Approximate duration and tempo percentiles per playlist using bounded-memory sketches.

    Each estimate is an observed value with a relative rank error of at most 1/``accuracy``.
    """
    tempos = features.filter(col("tempo").isNotNull()).select("track_id", "tempo")
    with_tempo = salted_join(
        entries.select("id", "playlist_source"), tempos.toDF("id", "tempo"), ["id"]
    )

    def compute_quantiles(df: DataFrame, measure: str) -> DataFrame:
        estimates = percentile_approx(measure, list(_QUANTILES.values()), accuracy)
        return (
            df.filter(col(measure).isNotNull())
            .groupBy("playlist_source")
            .agg(
                lit(measure).alias("measure"),
                count("*").alias("value_count"),
                *(
                    estimates[i].cast("double").alias(name)
                    for i, name in enumerate(_QUANTILES)
                ),
            )
        )

    return compute_quantiles(entries, "duration_ms").union(
        compute_quantiles(with_tempo, "tempo")
    )
