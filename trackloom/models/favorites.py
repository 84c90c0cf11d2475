"""Predict favorites from audio features. A favorite is a track repeated within any playlist."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, try_divide, when

from trackloom.entries import aggregate_weights
from trackloom.functions.numbers import total
from trackloom.models.holdout import is_held_out
from trackloom.operators.numbering import with_running_total

PREDICTORS = (
    "tempo",
    "loudness",
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
)


class FavoriteModel(NamedTuple):
    """A logistic regression on the predictors."""

    intercept: float
    coefficients: dict[str, float]

    def score(self) -> Column:
        """Return the predicted probability that a track is a favorite."""
        terms = (col(predictor) * coef for predictor, coef in self.coefficients.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def labelled_tracks(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Return stored tracks that have all predictors, with ``split`` and ``is_favorite``."""
    labels = (
        aggregate_weights(entries, "playlist_source", "id")
        .groupBy("id")
        .agg((F.max("weight") > 1).alias("is_favorite"))
    )
    complete_features = features.select(
        col("track_id").alias("id"), *PREDICTORS
    ).dropna()
    split = when(is_held_out(), "test").otherwise("train")
    return labels.join(complete_features, "id").withColumn("split", split)


def fit_favorite_model(tracks: DataFrame) -> FavoriteModel:
    """Fit on the train split of ``labelled_tracks``. If it is empty, the model predicts 0.5."""
    train_df = tracks.filter(col("split") == "train").select(
        array_to_vector(array(*PREDICTORS)).alias("features"),
        col("is_favorite").cast("double").alias("label"),
    )
    if train_df.isEmpty():
        return FavoriteModel(0.0, dict.fromkeys(PREDICTORS, 0.0))
    model = LogisticRegression(family="binomial").fit(train_df)
    coefficients = model.coefficients.toArray().tolist()
    return FavoriteModel(model.intercept, dict(zip(PREDICTORS, coefficients)))


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's track count, favorite count and ROC AUC.

    The AUC is the probability that a favorite scores higher than a non-favorite.
    """
    score_counts = (
        predictions.filter(col("split") == "test")
        .groupBy("score")
        .agg(
            count_if("is_favorite").alias("favorites"),
            count_if(~col("is_favorite")).alias("others"),
        )
    )
    score_counts = with_running_total(score_counts, [], [col("score")], col("others"))
    negatives_below = col("running_total") - col("others") / 2
    pair_count = F.sum("favorites").cast("double") * F.sum("others")
    return score_counts.withColumn("beaten", negatives_below).agg(
        (total("favorites") + total("others")).alias("test_tracks"),
        total("favorites").alias("test_favorites"),
        try_divide(F.sum(col("favorites") * col("beaten")), pair_count).alias(
            "area_under_roc"
        ),
    )
