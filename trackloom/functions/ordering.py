"""The library's standard sort order: ascending, strings by code point, nulls last."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, isnull, struct


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last. Spark defaults to nulls first."""
    return [asc_nulls_last(column) for column in columns]


def descending_sort_keys(metric: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys for ``metric`` descending, then ``tie_breakers`` ascending."""
    return [desc_nulls_last(metric), *ascending(*tie_breakers)]


def min_struct(*columns: str) -> Column:
    """Aggregate each group to a struct of ``columns`` from its first row when sorted by them."""
    fields = []
    for column in columns:
        fields += [isnull(column).alias(f"{column}_is_null"), column]
    return F.min(struct(*fields))
