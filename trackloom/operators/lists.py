"""Aggregate each group's values into a sorted, delimited string."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    substr,
    substring,
)


def sorted_list_per_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *,
    piece_length: int,
    separator: str = ",",
    copies: str | None = None,
) -> DataFrame:
    """Sort and concatenate a string column's non-null values per key, keeping the column name.

    Each distinct value appears once, or as many times as the sum of its ``copies`` column.

    No single task collects all rows of a large group. Duplicates are aggregated before the shuffle.
    Values are then bucketed by their first ``piece_length`` characters, the buckets are sorted and
    concatenated in parallel, and only the resulting strings are merged in one task.
    """
    repeat_count = F.sum(copies).cast("int") if copies else lit(1)
    repeated_value = struct(
        column, repeat(concat(lit(separator), column), "times").alias("text")
    )
    buckets = (
        df.groupBy(*keys, column)
        .agg(repeat_count.alias("times"))
        .groupBy(*keys, substring(column, 1, piece_length).alias("piece"))
        .agg(
            array_join(sort_array(collect_list(repeated_value))["text"], "").alias(
                "text"
            )
        )
    )
    merged = array_join(sort_array(collect_list(struct("piece", "text")))["text"], "")
    return buckets.groupBy(*keys).agg(
        substr(merged, lit(len(separator) + 1)).alias(column)
    )
