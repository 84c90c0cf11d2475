"""Find the first gap in a set of position intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from trackloom.functions.numbers import floor_div

# Positions per block: one bit each in a positive 64-bit integer.
_BLOCK_BITS = 62


def first_gap(intervals: DataFrame, key: str) -> DataFrame:
    """Return the smallest non-negative position not covered per key, as ``first_gap``.

    Intervals are half-open, ``[start, stop)``, and may overlap, repeat or be empty. Each is encoded
    as bitmasks over fixed-size blocks of positions and aggregated per block, so a key's intervals
    never have to be shuffled to a single task.

    The gap is at 0 or at some interval's ``stop``, so those blocks are checked even if empty.
    """
    start = col("start")
    stop = col("stop")
    covered = col("covered")
    block_ids = sequence(floor_div(start, _BLOCK_BITS), floor_div(stop, _BLOCK_BITS))
    block_start = col("block") * _BLOCK_BITS
    mask = _low_bits_mask(stop - block_start) - _low_bits_mask(start - block_start)
    trailing_ones = bit_count(covered.bitwiseXOR(covered + 1)) - 1
    return (
        intervals.withColumn("block", explode(array_union(block_ids, array(lit(0)))))
        .groupBy(key, "block")
        .agg(bit_or(mask).alias("covered"))
        .filter(trailing_ones < _BLOCK_BITS)
        .groupBy(key)
        .agg(F.min(block_start + trailing_ones).alias("first_gap"))
    )


def _low_bits_mask(num_bits: Column) -> Column:
    clamped_bits = least(greatest(num_bits, lit(0)), lit(_BLOCK_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), clamped_bits) - 1
