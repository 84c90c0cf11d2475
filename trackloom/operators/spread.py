"""Repartitioning for compute-heavy stages that Spark would give too few tasks by input size."""

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input splits would leave most of them idle.

    JSON compresses so well that a single split can take minutes to parse. An input with enough
    splits is returned unchanged, so large inputs are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step with high fan-out.

    The partition count is explicit so that AQE does not coalesce partitions that look small.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)
