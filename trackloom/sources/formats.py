"""File formats and the options that preserve values across a write/read round trip."""

from collections.abc import Mapping
from typing import NamedTuple

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class FileFormat(NamedTuple):
    """A Spark data source and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str]


PARQUET = FileFormat("parquet", {})

TEXT = FileFormat("text", {"lineSep": "\n"})

JSON_LINES = FileFormat(
    "json",
    {"ignoreNullFields": "false", "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT},
)

# Nulls and empty strings are both written as empty fields. Fields may contain line breaks, so the
# files are not splittable; maxRecordsPerFile keeps each one small enough for a single task.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT,
        "maxRecordsPerFile": "1000000",
    },
)
