"""Plain-file exports and small metadata files that can be read without this library."""

import json
import posixpath
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackloom.sources import files
from trackloom.sources.formats import FileFormat

_COMMIT_MARKER = "_EXPORTED"


@dataclass(frozen=True)
class ExportFolder:
    """A folder containing only the files of the latest committed write.

    New files are written to a staging folder and then swapped in. Previous exports are archived in
    the sibling folder ``_superseded/<name>``. A folder with unrelated data is never overwritten.
    """

    spark: SparkSession
    location: str
    file_format: FileFormat

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return files.exists(self.spark, f"{self.location}/{_COMMIT_MARKER}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the exported rows with the given schema."""
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )
        return reader.schema(schema).load(self.location)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the export with ``df`` and return the rows read back from storage."""
        if not self.exists() and files.find_first_data_file(self.spark, self.location):
            raise FileExistsError(
                f"{self.location} holds other files; export to another location"
            )
        parent, name = posixpath.split(files.qualify_path(self.spark, self.location))
        staging_path = files.make_staging_path(f"{parent}/{name}")
        df.write.save(staging_path, self.file_format.name, **self.file_format.options)
        files.write_text(self.spark, f"{staging_path}/{_COMMIT_MARKER}", "")
        if files.exists(self.spark, self.location):
            archive_path = f"{parent}/_superseded/{name}"
            files.move(
                self.spark,
                self.location,
                f"{archive_path}/{_next_sequence_number(self.spark, archive_path)}",
            )
        files.move(self.spark, staging_path, self.location)
        return self.read(df.schema)


@dataclass(frozen=True)
class MetadataStore:
    """A small key-value store of versioned JSON files, the latest holding the current state."""

    spark: SparkSession
    location: str

    def read(self) -> dict[str, Any] | None:
        """Return the latest values, or None if nothing has been written."""
        file_names = files.list_child_names(self.spark, self.location, "[0-9]*.json")
        if not file_names:
            return None
        return json.loads(
            files.read_text(self.spark, f"{self.location}/{file_names[-1]}")
        )

    def write(self, **values: Any) -> None:
        """Atomically write the values as a new version."""
        path = (
            f"{self.location}/{_next_sequence_number(self.spark, self.location)}.json"
        )
        staging_path = files.make_staging_path(path)
        files.write_text(self.spark, staging_path, json.dumps(values))
        files.move(self.spark, staging_path, path)


def _next_sequence_number(spark: SparkSession, folder: str) -> str:
    versions = files.list_child_names(spark, folder, "[0-9]" * 8 + "*")
    return f"{int(versions[-1][:8]) + 1 if versions else 1:08d}"
