"""Exact quantiles computed from a table of value counts.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module
derives quantiles from the cumulative counts instead. Quantile p of n values is the value at
zero-based position p(n - 1), with linear interpolation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from trackloom.operators.numbering import with_running_total


def value_counts(
    df: DataFrame, value: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``value`` per key, or sum ``weight`` if given."""
    occurrences = F.sum(weight) if weight else count("*")
    return (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, col(value).alias("value"))
        .agg(occurrences.alias("occurrences"))
    )


def exact_quantiles(
    counts: DataFrame, quantiles: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the named quantiles per key from ``value_counts`` output of any cardinality."""
    cumulative = with_running_total(counts, keys, [col("value")], col("occurrences"))
    return cumulative.groupBy(*keys).agg(
        *(_quantile(p).alias(name) for name, p in quantiles.items())
    )


def small_domain_median(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``median`` per key from low-cardinality ``value_counts`` output."""
    return small_domain_quantiles(counts, {"median": 0.5}, keys)


def small_domain_quantiles(
    counts: DataFrame, quantiles: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the named quantiles per key from low-cardinality ``value_counts`` output."""
    key_window = Window.partitionBy(*keys)
    cumulative = counts.withColumns(
        {
            "running_total": F.sum("occurrences").over(key_window.orderBy("value")),
            "total": F.sum("occurrences").over(key_window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        *(_quantile(p).alias(name) for name, p in quantiles.items())
    )


def _quantile(p: float) -> Column:
    position = (col("total") - 1) * p
    lower = F.min(when(col("running_total") > floor(position), col("value")))
    upper = F.min(when(col("running_total") > ceil(position), col("value")))
    fraction = F.max(position - floor(position))
    return lower * (1 - fraction) + upper * fraction
