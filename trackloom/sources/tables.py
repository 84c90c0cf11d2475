"""Versioned Parquet tables with atomic writes, shared by batch and streaming jobs.

Plain files cannot be updated atomically, so each write goes to a new version folder::

    entries/v00000001-full/        superseded snapshot
    entries/v00000002-full/        current base snapshot
    entries/v00000003-added/       appended rows
    entries/v00000004-retired.id/  keys deleted from earlier versions
    entries/v00000004-changed/     rows inserted by the same commit
    entries/v00000005-full/        uncommitted (no _SUCCESS marker), so ignored

A table may also start as a link to data stored elsewhere. Files are never overwritten or removed,
so a job may read the table it is updating, and readers get snapshot isolation. Concurrent writers
are not supported.
"""

import posixpath
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, struct, substring, substring_index
from pyspark.sql.types import StructType

from trackloom.sources import files
from trackloom.sources.exports import ExportFolder, MetadataStore
from trackloom.sources.formats import FileFormat

# Kinds of folders that hold rows.
_WRITE_KINDS = _FULL, _LINKED, _ADDED, _CHANGED = "full", "linked", "added", "changed"
# Kinds of deletes: a folder of keys, or an empty marker file meaning the keys of the upserted rows.
_KEY_KINDS = _RETIRED, _UPSERTED = "retired", "upserted"
_VERSION_NAME_PATTERN = (
    rf"v(\d{{8}})-({'|'.join(_WRITE_KINDS + _KEY_KINDS)})(?:\.(.+))?"
)

# The number of incremental writes between compaction checks, and the number that forces compaction.
WRITES_PER_CHECK = 16
MAX_WRITES = 1_024


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


class TableVersion(NamedTuple):
    """A version folder. ``tag`` is the label of a write, or the key columns of a delete."""

    number: int
    kind: str
    tag: str | None
    folder: str


class AppendOnlyFiles(NamedTuple):
    """File locations of a table that has only been appended to since its last full write."""

    base: list[str]
    later_pattern: str
    base_version: int


@dataclass(frozen=True)
class Table:
    """A versioned table at ``location``. Plain files and folders are supported as read-only.

    A write may carry a ``label``, which a restarted job can pass to ``has_write`` for idempotency.
    """

    spark: SparkSession
    location: str
    schema: StructType | str | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label was ever committed."""
        return any(self._is_complete(v) for v in self._versions() if v.tag == label)

    def current_folders(self) -> list[str]:
        """Return the folders of the last full write and of all writes since."""
        return [version.folder for version in self._current()]

    def superseded_folders(self) -> list[str]:
        """Return the folders before the last full write, which new readers no longer need."""
        base_number = min((version.number for version in self._current()), default=0)
        return [
            version.folder
            for version in self._versions()
            if version.number < base_number
        ]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or version ``as_of``. Later writes do not affect the result."""
        versions = self._current(as_of)
        if not versions:
            if self._versions() or not files.exists(self.spark, self.location):
                raise FileNotFoundError(f"There is no table at {self.location}")
            listing_options = files.get_listing_options(self.spark, self.location)
            return self._reader(self.schema).load(self.location, **listing_options)

        deletes = self._retirements(versions)
        if len(versions) == 1:
            return self._read_first(versions[0], self.schema)
        output_schema = self._read_first(versions[0], self.schema).schema
        key_fields = {
            field.name: field
            for delete_keys in deletes
            for field in delete_keys.schema[:-1]
        }
        schema = StructType(
            [
                *output_schema,
                *(
                    key_fields[name]
                    for name in key_fields
                    if name not in output_schema.names
                ),
            ]
        )
        df = self._read_first(versions[0], schema).withColumn("_version", lit(0))
        delta_df = self._read_folders(versions[1:], schema).withColumn(
            "_version", source_version_number()
        )
        df = df.unionByName(delta_df)
        # Join the delete keys as stored, so Spark can broadcast them or split a skewed partition.
        for delete_keys in deletes:
            key_conditions = [
                col(name) == col(f"_retired.{name}")
                for name in delete_keys.columns[:-1]
            ]
            precedes_delete = col("_version") < col("_retired._version")
            tombstones = delete_keys.select(struct("*").alias("_retired"))
            df = df.join(tombstones, [*key_conditions, precedes_delete], "left_anti")
        return df.select(output_schema.names)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def growth(self, as_of: int | None = None) -> AppendOnlyFiles:
        """Return the paths to stream the table from. Updates and deletes cannot be streamed."""
        base, *deltas = self._current(as_of)
        if any(version.kind != _ADDED for version in deltas):
            raise ValueError(f"Rows of {self.location} were replaced; compact it first")
        base_paths = [base.folder]
        if base.kind == _LINKED:
            source, version = self._link(base)
            base_paths = source.growth(version).base if version else [source.location]
        if as_of:
            base_paths += [version.folder for version in deltas]
        kinds = ",".join([_FULL, _ADDED, _CHANGED, _RETIRED])
        return AppendOnlyFiles(
            base_paths, f"{self.location}/v*-{{{kinds}}}*", base.number
        )

    def start_from(self, source: str) -> None:
        """Start as a shallow clone of ``source``, whose files are not copied and must be kept."""
        if not files.exists(self.spark, source):
            raise FileNotFoundError(f"There is no table at {source}")
        version = max(
            (v.number for v in Table(self.spark, source)._current()), default=None
        )
        folder = self._next(_LINKED).folder
        MetadataStore(self.spark, folder).write(
            source=files.qualify_path(self.spark, source), version=version
        )
        files.write_text(self.spark, f"{folder}/_SUCCESS", "")

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, and return it as read back from storage."""
        return self._write(df, self._next(_FULL))

    def append(
        self, df: DataFrame, folder_per: str | None = None, label: str | None = None
    ) -> DataFrame:
        """Append ``df``, creating the table if needed, and return it as read back from storage.

        If ``folder_per`` is set, the output is partitioned by that column.
        """
        return self._write(df, self._next(_ADDED, label), folder_per)

    def change(
        self, delete_keys: DataFrame, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Atomically delete the existing rows matching ``delete_keys`` and insert ``df``.

        Only the keys and the new rows are written. Returns those rows as read back from storage.
        """
        delete_version = self._next(_RETIRED, ".".join(delete_keys.columns))
        if not self.exists() or self._write(delete_keys, delete_version).isEmpty():
            return self.append(df, label=label)
        return self._write(df, self._version(delete_version.number, _CHANGED, label))

    def upsert(self, key: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically insert ``df``, replacing any existing rows with the same ``key``."""
        if not self.exists():
            return self.append(df, label=label)
        marker = self._next(_UPSERTED, key)
        files.write_text(self.spark, marker.folder, "")
        return self._write(df, self._version(marker.number, _CHANGED, label))

    def compact(self) -> DataFrame:
        """Rewrite the table as a single folder, so readers no longer scan deleted rows."""
        return self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact once incremental writes reach the base's size or number ``MAX_WRITES``.

        At the size threshold, a rewrite costs at most twice as much as those writes.
        """
        base, *deltas = self._current()
        if not deltas or len(deltas) % WRITES_PER_CHECK:
            return
        base_path = (
            self._link(base)[0].location if base.kind == _LINKED else base.folder
        )
        delta_bytes = sum(
            files.size_in_bytes(self.spark, version.folder) for version in deltas
        )
        if len(deltas) >= MAX_WRITES or delta_bytes >= files.size_in_bytes(
            self.spark, base_path
        ):
            self.compact()

    def _retirements(self, versions: list[TableVersion]) -> list[DataFrame]:
        """Return one DataFrame of delete keys and their ``_version`` per set of key columns."""
        changes = {
            version.number: version for version in versions if version.kind == _CHANGED
        }
        versions_by_key = defaultdict(list)
        for v in self._versions():
            if v.kind in _KEY_KINDS and v.number in changes:
                versions_by_key[v.tag].append(
                    v if v.kind == _RETIRED else changes[v.number]
                )
        return [
            self._read_folders(key_versions, None).select(
                *key.split("."), source_version_number().alias("_version")
            )
            for key, key_versions in versions_by_key.items()
        ]

    def _read_first(
        self, version: TableVersion, schema: StructType | str | None
    ) -> DataFrame:
        if version.kind != _LINKED:
            return self._read_folders([version], schema)
        source, source_version = self._link(version)
        return Table(self.spark, source.location, schema).read(source_version)

    def _write(
        self, df: DataFrame, version: TableVersion, folder_per: str | None = None
    ) -> DataFrame:
        writer = df.write
        if folder_per:
            writer = df.withColumn("part", df[folder_per]).write.partitionBy("part")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if version.kind == _ADDED:
            # Streams do not wait for _SUCCESS, so stage appended files and publish them together.
            staging_path = files.make_staging_path(version.folder)
            writer.parquet(staging_path)
            files.move(self.spark, staging_path, version.folder)
        else:
            writer.parquet(version.folder)
        return self._read_folders([version], df.schema)

    def _current(self, as_of: int | None = None) -> list[TableVersion]:
        current = []
        for version in reversed(self._versions()):
            if version.number <= (as_of or version.number) and self._is_complete(
                version
            ):
                current.insert(0, version)
                if version.kind in (_FULL, _LINKED):
                    break
        return current

    def _is_complete(self, version: TableVersion) -> bool:
        return version.kind in _WRITE_KINDS and files.exists(
            self.spark, f"{version.folder}/_SUCCESS"
        )

    def _link(self, version: TableVersion) -> tuple["Table", int | None]:
        link = MetadataStore(self.spark, version.folder).read()
        return Table(self.spark, link["source"]), link["version"]

    def _next(self, kind: str, tag: str | None = None) -> TableVersion:
        versions = self._versions()
        if not versions and files.find_first_data_file(self.spark, self.location):
            raise FileExistsError(
                f"{self.location} holds plain files; import them into a new table"
            )
        return self._version(versions[-1].number + 1 if versions else 1, kind, tag)

    def _version(self, number: int, kind: str, tag: str | None) -> TableVersion:
        name = f"v{number:08d}-{kind}" + (f".{tag}" if tag else "")
        return TableVersion(number, kind, tag, f"{self.location}/{name}")

    def _versions(self) -> list[TableVersion]:
        names = files.list_child_names(self.spark, self.location, "v[0-9]*")
        matches = filter(
            None, (re.fullmatch(_VERSION_NAME_PATTERN, name) for name in names)
        )
        return [self._version(int(match[1]), match[2], match[3]) for match in matches]

    def _read_folders(
        self, versions: list[TableVersion], schema: StructType | str | None
    ) -> DataFrame:
        folders = [version.folder for version in versions]
        return self._reader(schema).option("recursiveFileLookup", True).load(folders)

    def _reader(self, schema: StructType | str | None) -> DataFrameReader:
        reader = self.spark.read.format("parquet")
        return reader.schema(schema) if schema else reader


def source_folder_name() -> Column:
    """Return the name of the folder that each row was read from."""
    return substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)


def source_version_number() -> Column:
    """Return the number of the table version that each row was read from."""
    return substring(source_folder_name(), 2, 8).try_cast("int")


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, with one subfolder per table."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the path of a subfolder."""
        return posixpath.join(self.location, name)

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return a Parquet table for downstream jobs to read."""
        return Table(self.spark, self.path(name), schema)

    def export(self, name: str, file_format: FileFormat) -> ExportFolder:
        """Return a folder of plain files in ``file_format``, for users and external tools."""
        return ExportFolder(self.spark, self.path(name), file_format)

    def note(self, name: str) -> MetadataStore:
        """Return a metadata store for the few values that a job persists between runs."""
        return MetadataStore(self.spark, self.path(name))
