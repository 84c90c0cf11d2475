"""Batch and streaming readers for job inputs.

Every input may be a Parquet table with the schema in ``schemas``. Raw fetcher output may also be
in its original format, as described by each reader. A missing location raises an error.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    timestamp_add,
    to_json,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from trackloom.sources import files, schemas
from trackloom.sources.exports import MetadataStore
from trackloom.sources.tables import Table, source_folder_name, source_version_number

# Cap the micro-batch size so that interrupting a backlog loses only a few minutes of work.
BATCH_BYTES_PER_CORE = 256 << 20

_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged_text",
}


def read_entries(spark: SparkSession, location: str) -> DataFrame:
    """Read an entry table written by batch or streaming jobs. Fail if key columns are missing."""
    _require_columns(spark, location, "id", "playlist_source")
    return Table(spark, location, schemas.ENTRIES).read()


def read_features(spark: SparkSession, location: str) -> DataFrame:
    """Read a feature table written by batch or streaming jobs. Fail if ``track_id`` is missing."""
    _require_columns(spark, location, "track_id")
    return Table(spark, location, schemas.FEATURES).read()


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a manifest: a text file with one playlist id per line.

    Line numbers follow the file's order. They have gaps if the file is read in several splits.
    """
    if detect_file_format(spark, location) == "parquet":
        return Table(spark, location, schemas.MANIFEST_LINES).read()
    return spark.read.text(location).select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        col("value").alias("line_text"),
    )


def read_records(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read required records from JSON Lines, failing on any corrupt record."""
    if detect_file_format(spark, location) == "parquet":
        return Table(spark, location, schema).read()
    reader = spark.read.schema(schema).options(
        **files.get_listing_options(spark, location)
    )
    return reader.json(location, mode="FAILFAST")


def read_raw_records(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read pages, raw items or feature batches from JSON Lines in permissive mode.

    A response field, such as a page's ``body``, may be nested JSON or a JSON string. A corrupt
    record produces a row that is null except for ``damaged_text`` and ``damaged_file``.
    """
    if detect_file_format(spark, location) == "parquet":
        return _add_null_corrupt_columns(Table(spark, location, schema).read())
    reader = spark.read.schema(f"{schema}, damaged_text STRING")
    listing_options = files.get_listing_options(spark, location)
    return _flag_corrupt_records(
        reader.options(**_PERMISSIVE_OPTIONS, **listing_options).json(location)
    )


def get_corrupt_records(raw_records: DataFrame) -> DataFrame:
    """Return the ``file``, ``reason`` and ``raw_text`` of corrupt ``read_raw_records`` rows."""
    record = struct(*raw_records.drop("damaged_text", "damaged_file").columns)
    # Reference every field: Spark parses only those a query uses, and any of them may be corrupt.
    is_corrupt = col("damaged_text").isNotNull() & (to_json(record) == "{}")
    return raw_records.filter(is_corrupt).select(
        col("damaged_file").alias("file"),
        lit("damaged_line").alias("reason"),
        col("damaged_text").alias("raw_text"),
    )


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read pages stored as records (see ``read_raw_records``) or as one JSON file per response.

    Response files may have any name and are partitioned as
    ``playlist_id=<id>/page_offset=<offset>``. Their modification time is used as ``fetched_at``.
    """
    if not _has_response_files(spark, location):
        return read_raw_records(spark, location, schemas.PAGES)
    reader = spark.read.schema("body STRING, playlist_id STRING, page_offset BIGINT")
    responses = reader.text(location, wholetext=True)
    return _add_null_corrupt_columns(
        responses.withColumns(
            {"page_id": _file_id(), "fetched_at": _file_modification_time()}
        )
    )


def read_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Read playlist checkpoints: one JSON file per playlist, named ``playlist_<id>.json``."""
    if detect_file_format(spark, location) == "parquet":
        return Table(spark, location, schemas.SNAPSHOTS).read()
    # Spark URI-encodes the name. Escape plus signs so url_decode does not turn them into spaces.
    file_name = url_decode(regexp_replace("_metadata.file_name", r"\+", "%2B"))
    return _read_whole_text_files(spark, location).select(
        file_name.alias("file_name"), "body"
    )


def read_feature_checkpoints(spark: SparkSession, location: str) -> DataFrame:
    """Read feature checkpoints, one JSON file per run, using modification time as ``saved_at``."""
    if detect_file_format(spark, location) == "parquet":
        return Table(spark, location, schemas.FEATURE_CHECKPOINTS).read()
    return _read_whole_text_files(spark, location).select(
        _file_id().alias("checkpoint_id"),
        _file_modification_time().alias("saved_at"),
        "body",
    )


def stream_raw_records(
    spark: SparkSession,
    location: str,
    schema: str,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from a landing folder, producing the same rows as ``read_raw_records``.

    ``file_format`` is ``json`` or ``parquet``. It is required only while the folder is empty.
    """
    file_format = detect_file_format(spark, location) or file_format
    if file_format not in ("json", "parquet"):
        raise FileNotFoundError(
            f"Nothing has landed at {location} yet, so name its file format"
        )
    if Table(spark, location).exists() or _has_response_files(spark, location):
        raise ValueError(
            f"A stream needs a landing folder of records, and {location} is none"
        )
    if file_format == "parquet":
        return _add_null_corrupt_columns(
            _stream_files(spark, location, schema, files_per_batch)
        )
    permissive_schema = f"{schema}, damaged_text STRING"
    return _flag_corrupt_records(
        _stream_files(spark, location, permissive_schema, files_per_batch, "json")
    )


def stream_entries(
    spark: SparkSession,
    location: str,
    followed: MetadataStore,
    file_format: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream entries from a landing folder, or from an entry table and its subsequent appends.

    The stream cannot retract rows, so to avoid double counting it fails if the table is overwritten
    or rows are deleted. ``followed`` stores the base version that the stream started from.
    """
    table = Table(spark, location)
    if not table.exists():
        raw_records = stream_raw_records(
            spark, location, schemas.ENTRIES, file_format, files_per_batch
        )
        return raw_records.filter(col("id").isNotNull())

    stream_source = table.growth()
    error_message = f"{location} was rewritten; follow it from a new output folder"
    if followed.read() is None:
        followed.write(version=stream_source.base_version)
    if followed.read()["version"] != stream_source.base_version:
        raise ValueError(error_message)
    is_after_base = source_version_number() > stream_source.base_version
    is_rewrite = is_after_base & ~source_folder_name().contains("-added")
    incremental_stream = (
        _stream_reader(spark, schemas.ENTRIES, files_per_batch)
        .parquet(stream_source.later_pattern)
        .filter(is_after_base)
        .withColumn(
            "id", when(is_rewrite, raise_error(error_message)).otherwise(col("id"))
        )
    )
    base_streams = (
        _stream_files(spark, path, schemas.ENTRIES, files_per_batch)
        for path in stream_source.base
    )
    return reduce(DataFrame.unionByName, base_streams, incremental_stream)


def detect_file_format(spark: SparkSession, location: str) -> str | None:
    """Detect ``parquet`` by extension; otherwise return ``json``, or None if there are no files."""
    if not files.exists(spark, location):
        raise FileNotFoundError(f"There is nothing at {location}")
    data_file = files.find_first_data_file(spark, location)
    if location.endswith(".parquet") or (data_file and data_file.endswith(".parquet")):
        return "parquet"
    return "json" if data_file else None


def _require_columns(spark: SparkSession, location: str, *columns: str) -> None:
    """Raise on missing columns, which Spark silently reads as null under an explicit schema."""
    if files.find_first_data_file(spark, location):
        if missing_columns := set(columns) - set(Table(spark, location).read().columns):
            raise ValueError(
                f"The table at {location} lacks {', '.join(sorted(missing_columns))}"
            )


def _flag_corrupt_records(records: DataFrame) -> DataFrame:
    is_valid = col("damaged_text").isNull()
    fields = {
        name: when(is_valid, col(name)) for name in records.drop("damaged_text").columns
    }
    return records.withColumns(
        {**fields, "damaged_file": when(~is_valid, col("_metadata.file_path"))}
    )


def _add_null_corrupt_columns(records: DataFrame) -> DataFrame:
    null_string = lit(None).cast("string")
    return records.withColumns(
        {"damaged_text": null_string, "damaged_file": null_string}
    )


def _stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    files_per_batch: int | None,
    file_format: str = "parquet",
) -> DataFrame:
    reader = _stream_reader(spark, schema, files_per_batch).format(file_format)
    reader = reader.options(
        **_PERMISSIVE_OPTIONS, **files.get_listing_options(spark, location)
    )
    if files.is_file(spark, location):
        # A file stream source requires a folder or a glob, so express the file path as a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.load(location)


def _stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)


def _has_response_files(spark: SparkSession, location: str) -> bool:
    path = files.find_first_data_file(spark, location) or ""
    return (
        re.search(r"playlist_id=[^/]*/page_offset=\d+/[^/]*\.json$", path) is not None
    )


def _read_whole_text_files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("body STRING").text(
        location, wholetext=True, recursiveFileLookup=True
    )


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")


def _file_modification_time() -> Column:
    """Return the source file's modification time in UTC."""
    epoch_micros = unix_micros("_metadata.file_modification_time")
    return timestamp_add(
        "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
    )
