"""Fixed-size, mergeable HyperLogLog sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 registers take 16 KB at most and have a standard error of 0.8%.
_PRECISION_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _PRECISION_BITS)
