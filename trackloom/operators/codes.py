"""Encode long strings as integers to reduce the size of downstream shuffles."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_MAX_SEED_ATTEMPTS = 100


def build_hash_encoder(
    df: DataFrame, columns: Sequence[str], bits: int
) -> Callable[[str], Column]:
    """Build a function that encodes a string column as ``bits``-bit integers, preserving nulls.

    Codes are hashes, so no join is needed to assign them. The encoder uses the first seed that
    produces no collisions among the values in the given ``columns`` of ``df``.
    """
    distinct_values = df.select(explode(array(*columns)).alias("name")).distinct()
    for seed in range(_MAX_SEED_ATTEMPTS):
        encode = partial(_hash_code, seed=seed, bits=bits)
        if (
            distinct_values.groupBy(encode("name"))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return encode
    raise ValueError(f"There are too many names for codes of {bits} bits")


def _hash_code(column: str, seed: int, bits: int) -> Column:
    hashed = shiftrightunsigned(xxhash64(lit(seed), column), 64 - bits)
    return when(col(column).isNotNull(), hashed)
