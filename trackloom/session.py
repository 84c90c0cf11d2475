"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Reuse generated code across a job's similar query plans and a stream's repeated ones.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(app_name: str = "trackloom") -> SparkSession.Builder:
    """Return a builder configured for these jobs. Resource sizing is left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONFIG)
