"""Holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_held_out(track_id: str = "id") -> Column:
    """Flag ids that start with a digit. Ids are random, so this split is unbiased and stable."""
    return col(track_id).rlike(r"\A[0-9]")
