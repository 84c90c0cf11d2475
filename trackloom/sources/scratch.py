"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written tables, so they outlive any executor. Each application works in a folder of its
own, which is removed when the application ends.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from trackloom.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for output that is only needed while the application runs."""
    return f"{_get_or_create_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Parquet is used rather than ``checkpoint()`` so that readers benefit from column pruning and
    joins are planned from the table's actual size.
    """
    return _materialize(df, make_scratch_path(df.sparkSession, purpose), compression)


class RollingTable:
    """Materialized state of an iterative job. Only the latest is kept, to bound storage use."""

    def __init__(self, purpose: str) -> None:
        self._purpose = purpose
        self._path: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may read the previous state, then delete that state."""
        path = make_scratch_path(df.sparkSession, self._purpose)
        state = _materialize(df, path)
        if self._path:
            files.remove_owned_folder(df.sparkSession, self._path)
        self._path = path
        return state


def _materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_or_create_application_folder(spark: SparkSession) -> str:
    root = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    with _lock:
        if key not in _application_folders:
            folder = f"{root}/trackloom-{uuid.uuid4().hex}"
            files.create_temp_folder(spark, folder)
            _application_folders[key] = folder
        return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
