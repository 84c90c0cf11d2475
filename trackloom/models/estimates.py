"""Impute audio features for tracks that the service provides none for.

An estimate starts at the global mean plus the mean effect of the artist's genres. It is then
updated towards the artist mean and the album mean, each weighted by its sample size (empirical
Bayes shrinkage). The prior weight at each level is estimated from the within-group and
between-group variance.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trackloom.functions.numbers import total
from trackloom.functions.text import strip_whitespace
from trackloom.library.genres import distinct_artist_genres
from trackloom.models.holdout import is_held_out
from trackloom.operators.skew import salted_join
from trackloom.sources.scratch import materialize

# Target features, each with the fallback to use if no track has a value for it.
TARGET_DEFAULTS = {"energy": 0.5, "valence": 0.5, "tempo": 120.0}

# Level 0 is the whole library, and each of these columns subdivides the previous level.
_HIERARCHY = ("artist_id", "album_id")

_UPPER_BOUNDS = {"energy": 1.0, "valence": 1.0, "tempo": math.inf}

# Number of artists at which a genre's effect is half their mean deviation from the global mean.
_GENRE_PRIOR_WEIGHT = 3


def described_tracks(
    entries: DataFrame, features: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Return each stored track's artist, album, ``split``, observed targets and genre effects."""
    tracks = entries.groupBy("id").agg(
        F.min("artist_id").alias("artist_id"), F.min("album_id").alias("album_id")
    )
    split = when(col("track_id").isNull(), "missing").when(is_held_out(), "test")
    with_targets = tracks.join(features, col("id") == col("track_id"), "left").select(
        *tracks.columns, split.otherwise("train").alias("split"), *TARGET_DEFAULTS
    )
    with_targets = materialize(with_targets, "measured-tracks")
    effects = _compute_genre_effects(
        with_targets.filter(col("split") == "train"), artist_genres
    )
    with_effects = salted_join(with_targets, effects, ["artist_id"], "left")
    return with_effects.fillna(
        0.0, [f"{target}_by_genre" for target in TARGET_DEFAULTS]
    )


def estimate_features(tracks: DataFrame) -> DataFrame:
    """Fit on the train split of materialized ``described_tracks`` and estimate the other splits."""
    genre_effects = {target: col(f"{target}_by_genre") for target in TARGET_DEFAULTS}
    residuals = tracks.withColumns(
        {name: col(name) - genre_effects[name] for name in TARGET_DEFAULTS}
    )

    def clipped_estimate(target: str) -> Column:
        estimate = col(target) + genre_effects[target]
        return least(greatest(estimate, lit(0.0)), lit(_UPPER_BOUNDS[target])).alias(
            target
        )

    return _compute_shrinkage_estimates(residuals).select(
        "id", "split", *map(clipped_estimate, TARGET_DEFAULTS)
    )


def _compute_genre_effects(
    train_tracks: DataFrame, artist_genres: DataFrame
) -> DataFrame:
    """Average the genre effects (smoothed offsets from the all-artist mean) for each artist."""
    genres = (
        distinct_artist_genres(artist_genres)
        .withColumn("genre", lower(strip_whitespace("genre")))
        .distinct()
    )
    genres = materialize(genres, "artist-genres")
    artist_means = train_tracks.groupBy("artist_id").agg(
        *(avg(name).alias(name) for name in TARGET_DEFAULTS)
    )
    global_means = artist_means.agg(
        *(avg(name).alias(name) for name in TARGET_DEFAULTS)
    ).first()

    def smoothed_effect(target: str) -> Column:
        deviation_sum = total(col(target) - lit(global_means[target]))
        return (deviation_sum / (count(target) + _GENRE_PRIOR_WEIGHT)).alias(target)

    genre_effects = (
        genres.join(artist_means, "artist_id")
        .groupBy("genre")
        .agg(*map(smoothed_effect, TARGET_DEFAULTS))
    )
    return (
        salted_join(genres, genre_effects, ["genre"])
        .groupBy("artist_id")
        .agg(*(avg(target).alias(f"{target}_by_genre") for target in TARGET_DEFAULTS))
    )


def _compute_shrinkage_estimates(tracks: DataFrame) -> DataFrame:
    """Return non-training tracks with targets replaced by hierarchical shrinkage estimates."""
    levels = range(len(_HIERARCHY) + 1)
    is_train = col("split") == "train"
    group_moments = materialize(
        tracks.filter(is_train)
        .select(
            posexplode(array(*map(_group_key, levels))).alias("level", "group"),
            *TARGET_DEFAULTS,
        )
        .groupBy("level", "group")
        .agg(*(_moments(target).alias(f"{target}_seen") for target in TARGET_DEFAULTS)),
        "feature-groups",
    )
    level_stats = group_moments.groupBy("level").agg(
        *(_residual_stats(target).alias(target) for target in TARGET_DEFAULTS)
    )
    level_stats = {row.level: row for row in level_stats.collect()}

    to_estimate = tracks.filter(~is_train).drop(*TARGET_DEFAULTS)
    estimates = to_estimate.withColumns(
        {target: lit(default) for target, default in TARGET_DEFAULTS.items()}
    )
    if not level_stats:
        return estimates
    estimates = estimates.withColumns(
        {
            target: coalesce(lit(level_stats[0][target].mean), target)
            for target in TARGET_DEFAULTS
        }
    )
    for level in levels[1:]:
        with_moments = salted_join(
            estimates.withColumn("group", _group_key(level)),
            group_moments.filter(col("level") == level),
            ["group"],
            "left",
            census=to_estimate.withColumn("group", _group_key(level)),
        )
        estimates = with_moments.select(
            *to_estimate.columns,
            *(
                _updated_estimate(
                    name,
                    _estimate_prior_weight(
                        level_stats[level - 1][name], level_stats[level][name]
                    ),
                )
                for name in TARGET_DEFAULTS
            ),
        )
    return estimates


def compute_holdout_rmse(estimates: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of each target on the test split."""
    test_estimates = estimates.filter(col("split") == "test")
    return test_estimates.join(features, col("id") == col("track_id")).agg(
        count("*").alias("test_tracks"),
        *(
            sqrt(avg((test_estimates[target] - features[target]) ** 2)).alias(
                f"{target}_rmse"
            )
            for target in TARGET_DEFAULTS
        ),
    )


def _group_key(level: int) -> Column:
    """Return a track's hashed group key at ``level``. Null values form their own group."""
    return xxhash64(lit(level), *_HIERARCHY[:level])


def _moments(target: str) -> Column:
    value = col(target)
    return struct(
        count(value).alias("n"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )


def _residual_stats(target: str) -> Column:
    """Aggregate a level's group moments into counts, the mean and the residual sum of squares."""
    moments = col(f"{target}_seen")
    return struct(
        F.sum(moments["n"]).alias("tracks"),
        count_if(moments["n"] > 0).alias("groups"),
        try_divide(F.sum(moments["sum"]), F.sum(moments["n"])).alias("mean"),
        total(
            moments["squares"]
            - try_divide(moments["sum"] * moments["sum"], moments["n"])
        ).alias("error"),
    )


def _estimate_prior_weight(parent: Row, child: Row) -> float:
    """Estimate the track count at which a child group's mean weighs as much as the prior.

    This is the ratio of within-group to between-group variance, estimated by ANOVA.
    It is infinite if the groups cannot be shown to differ by more than chance.
    """
    if not parent.groups < child.groups < child.tracks:
        return math.inf
    within_variance = max(child.error, 0) / (child.tracks - child.groups)
    between_mean_square = (parent.error - child.error) / (child.groups - parent.groups)
    between_variance = (
        (between_mean_square - within_variance) * child.groups / child.tracks
    )
    return within_variance / between_variance if between_variance > 0 else math.inf


def _updated_estimate(target: str, prior_weight: float) -> Column:
    """Return the weighted average of the prior estimate and the group mean."""
    prior = col(target)
    moments = col(f"{target}_seen")
    if prior_weight == math.inf:
        return prior
    posterior = try_divide(
        moments["sum"] + prior_weight * prior, moments["n"] + prior_weight
    )
    return coalesce(posterior, prior).alias(target)
