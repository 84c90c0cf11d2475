"""Hadoop FileSystem helpers that work on any storage Spark can access."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.isFile(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of all files at or below the location."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_child_names(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return sorted child names matching a glob, or an empty list if the folder does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.isDirectory(path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        child.getPath().getName() for child in file_system.listStatus(path, glob_filter)
    )


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the path of the first file at or below the location that Spark would read, or None."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    children = file_system.listStatusIterator(path)
    while children.hasNext():
        child = children.next()
        if child.getPath().getName().startswith(("_", ".")):
            continue
        child_path = child.getPath().toString()
        data_file = (
            child_path if child.isFile() else find_first_data_file(spark, child_path)
        )
        if data_file:
            return data_file
    return None


def get_listing_options(spark: SparkSession, location: str) -> dict[str, bool]:
    """Return reader options that discover all files at or below the location.

    By default, Spark silently skips subfolders unless they are ``column=value`` partitions.
    """
    relative_path = (find_first_data_file(spark, location) or "").removeprefix(
        qualify_path(spark, location)
    )
    return {"recursiveFileLookup": "=" not in relative_path}


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def compute_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint for change detection, based on the path, file count and total size.

    For a single file, the fingerprint also includes the modification time.
    """
    if not exists(spark, location):
        raise FileNotFoundError(f"There is nothing at {location}")
    file_system, path = _get_filesystem_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    status = file_system.getFileStatus(path)
    mtime = status.getModificationTime() if status.isFile() else 0
    return f"{qualify_path(spark, location)} {summary.getFileCount()} {summary.getLength()} {mtime}"


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_staging_path(location: str) -> str:
    """Return a unique sibling path that readers ignore, for staging a write before a ``move``."""
    return posixpath.join(
        posixpath.dirname(location), f"_unfinished-{uuid.uuid4().hex}"
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    file_system, path = _get_filesystem_and_path(spark, target)
    if file_system.exists(path):
        raise FileExistsError(target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_get_filesystem_and_path(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def to_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location as a percent-encoded URI."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a folder and return its URI, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return to_uri(spark, location)


def create_temp_folder(spark: SparkSession, location: str) -> None:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    create_folder(spark, location)
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.deleteOnExit(path)


def remove_owned_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and wrote in this run."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
