"""A salted equi-join that distributes the rows of a hot key across many tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
Most lookups in this library are aggregates on the join key, which AQE does not split.
"""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trackloom.operators.spread import get_shuffle_partitions

# Below this row count, a single task can handle the whole input, so salting is skipped.
MIN_ROWS_TO_SALT = 50_000

# Rows sampled per shuffle partition to detect hot keys.
_SAMPLES_PER_PARTITION = 200

# Statistics for each ``census`` DataFrame, cached for as long as a job holds a reference to it.
_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, dict[int, int]]] = (
    WeakKeyDictionary()
)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The result equals ``facts.join(lookup, keys, how)`` for inner, left, semi and anti joins. The
    fact rows of a hot key are distributed across as many salts as the key needs, and its lookup
    rows are replicated for each salt. Other keys are not salted.

    Hot keys are detected eagerly by sampling ``census``, which defaults to ``facts``. If ``facts``
    is expensive to compute, pass the materialized table it was filtered or aggregated from.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    keys = list(keys)
    census = facts if census is None else census
    cached_hot_keys = _hot_key_cache.setdefault(census, {})
    if tuple(keys) not in cached_hot_keys:
        cached_hot_keys[tuple(keys)] = _detect_hot_keys(census, keys)
    hot_keys = cached_hot_keys[tuple(keys)]
    if not hot_keys:
        return facts.join(lookup, keys, how)

    num_salts = _salt_count(xxhash64(*keys), hot_keys)
    # Hashing the partition id spreads out identical rows. The salt is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *facts.columns), num_salts)
    salted_facts = facts.withColumn(
        "_salt", when(num_salts > 1, salt).otherwise(0).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def estimate_salt_count(census: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate the number of salts for each key, which is 1 unless it is hot in ``census``."""
    hot_keys = _detect_hot_keys(census, list(keys))
    return _salt_count(xxhash64(*keys), hot_keys) if hot_keys else lit(1)


def _detect_hot_keys(census: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key to its salt count, most frequent key first.

    A key is hot if it would fill half a partition, so there are at most about two per shuffle
    partition. The estimate only affects partitioning, never the join result.
    """
    if census not in _row_count_cache:
        _row_count_cache[census] = census.count()
    row_count = _row_count_cache[census]
    if row_count < MIN_ROWS_TO_SALT:
        return {}
    num_partitions = get_shuffle_partitions(census)
    fraction = min(1.0, _SAMPLES_PER_PARTITION * num_partitions / row_count)
    sampled_keys = census.select(xxhash64(*keys).alias("key_hash")).sample(
        fraction, seed=0
    )
    hot_key_counts = (
        sampled_keys.groupBy("key_hash")
        .count()
        .filter(col("count") > _SAMPLES_PER_PARTITION // 2)
    )
    samples_per_salt = _SAMPLES_PER_PARTITION / 8
    return {
        key_hash: math.ceil(sample_count / samples_per_salt)
        for key_hash, sample_count in sorted(
            hot_key_counts.collect(), key=lambda row: -row["count"]
        )
    }


def _salt_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    map_entries = ", ".join(
        f"{key}L, {num_salts}" for key, num_salts in hot_keys.items()
    )
    return when(
        key_hash.isin(list(hot_keys)), expr(f"map({map_entries})")[key_hash]
    ).otherwise(1)
