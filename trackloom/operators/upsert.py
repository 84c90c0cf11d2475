"""Upsert (insert or replace) by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with matching rows fully replaced by ``updates`` and new keys inserted.

    Both sides must be unique by key. An ``outcome`` column records whether a row was ``inserted``,
    ``replaced`` or ``kept``.
    """
    values = struct(*(column for column in target.columns if column != key))
    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("replaced")
    )
    return (
        target.select(key, values.alias("old"))
        .join(updates.select(key, values.alias("new")), key, "full")
        .select(key, coalesce(new, old).alias("row"), outcome.alias("outcome"))
        .select(key, "row.*", "outcome")
    )
