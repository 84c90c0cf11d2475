"""Row numbers and running totals over tables and groups too large for one task.

A window would send the whole table, or its largest group, to a single task. Instead, rows are
range-partitioned by the sort order. Each partition is processed independently and then offset by
the total of the preceding partitions. The partitions are materialized because Spark resamples the
range boundaries on every evaluation.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from trackloom.sources.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Rows with a leading ``ordinal`` column, plus the row count and range partition count."""

    rows: DataFrame
    total: int
    ranges: int


def with_ordinal(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add consecutive 1-based row numbers as a leading ``ordinal`` column, using one shuffle."""
    return number_ranges(materialize(sort_into_ranges(df, order), "ranges")).rows


def sort_into_ranges(
    df: DataFrame, order: Sequence[Column], first_range: int = 0
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_range`` and the ``_index`` within that range.

    The result must be materialized before it is numbered.
    """
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.withColumns(
        {"_range": spark_partition_id() + first_range, "_index": index}
    )


def number_ranges(ranges: DataFrame) -> NumberedRows:
    """Assign consecutive 1-based row numbers to the materialized output of ``sort_into_ranges``."""
    row_counts = dict(
        ranges.groupBy("_range").count().collect()
    )  # one row per shuffle partition
    num_ranges = max(row_counts, default=-1) + 1
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(num_ranges - 1)), initial=1
    )
    range_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    rows = ranges.select((range_offset + col("_index")).alias("ordinal"), "*")
    return NumberedRows(
        rows.drop("_range", "_index"), sum(row_counts.values()), num_ranges
    )


def with_ordinal_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add consecutive 1-based row numbers within each non-null key as ``ordinal``."""
    numbered = with_running_total(df, keys, order, lit(1))
    return numbered.select(*df.columns, col("running_total").alias("ordinal"))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], amount: Column
) -> DataFrame:
    """Add the ``running_total`` and overall ``total`` of ``amount`` for each non-null key."""
    ranges = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    range_keys = [*keys, "_range"]
    key_window = Window.partitionBy(*keys)
    offsets = (
        ranges.groupBy(*range_keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(
            *range_keys,
            (F.sum("_sum").over(key_window.orderBy("_range")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(amount).over(running_window)
    return ranges.join(offsets, range_keys).select(
        *df.columns, running_total.alias("running_total"), "total"
    )
