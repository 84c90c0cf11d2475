"""Histograms with equal-width bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, struct, when


def histogram(
    df: DataFrame,
    value_col: str,
    bins: int,
    *,
    weight: str | None = None,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Return one row per ``bin``, including empty bins, with its edges and ``track_count``.

    Bins are half-open, ``[lo, hi)``, except the last, which includes ``hi``. Each row counts once,
    or ``weight`` times. Nulls and values outside ``bounds`` are ignored. Without ``bounds``, the
    bins span the observed range, padded by 0.5 on each side if all values are equal, and the result
    is empty if there are no values.
    """
    lower, upper = map(lit, bounds) if bounds else _observed_bounds(df, value_col)
    span, last_bin = upper - lower, lit(bins - 1)
    value = col(value_col).cast("double")
    bin_index = greatest(least(floor((value - lower) * bins / span), last_bin), lit(0))
    # Give ignored rows zero weight. A filter would be pushed down into the input and prevent
    # shuffle reuse with other statistics computed from it.
    row_weight = when(
        value.between(lower, upper), col(weight) if weight else 1
    ).otherwise(0)
    all_bins = df.sparkSession.range(bins, numPartitions=1).select("id", lit(0))
    return (
        df.select(bin_index.alias("bin"), row_weight.alias("rows"))
        .union(all_bins)
        .groupBy("bin")
        .agg(F.sum("rows").alias("track_count"))
        .filter(span.isNotNull())
        .select(
            col("bin").cast("int"),
            (lower + col("bin") * span / bins).alias("lo"),
            (lower + (col("bin") + 1) * span / bins).alias("hi"),
            "track_count",
        )
        .orderBy("bin")
    )


def _observed_bounds(df: DataFrame, value_col: str) -> tuple[Column, Column]:
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    edges = struct(
        (min_value - padding).alias("least"), (max_value + padding).alias("greatest")
    )
    bounds = df.agg(edges).scalar()
    return bounds["least"], bounds["greatest"]
