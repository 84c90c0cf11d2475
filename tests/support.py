"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackloom.sources.exports import ExportFolder
from trackloom.sources.folder import TABLE_SCHEMAS, get_table_path
from trackloom.sources.tables import Table

FETCHED_AT = datetime(2026, 1, 1)
LATER_FETCHED_AT = datetime(2026, 1, 2)


def entry(playlist, track_id, **columns):
    return {
        "playlist_source": playlist,
        "id": track_id,
        "fetched_at": FETCHED_AT,
        **columns,
    }


def item(track_id, **track_fields):
    return {
        "added_at": "2020-03-15T12:00:00Z",
        "track": {"id": track_id, **track_fields},
    }


def page(page_id, playlist_id, offset, items, total=None, fetched_at=FETCHED_AT):
    body = json.dumps({"items": items, "total": total})
    return make_raw_page(page_id, playlist_id, offset, body, fetched_at)


def make_raw_page(page_id, playlist_id, offset, body, fetched_at=FETCHED_AT):
    return {
        "page_id": page_id,
        "playlist_id": playlist_id,
        "page_offset": offset,
        "fetched_at": fetched_at,
        "body": body,
    }


def make_batch(
    batch_id, track_ids, audio_features, fetched_at=FETCHED_AT, http_status=200
):
    return {
        "batch_id": batch_id,
        "fetched_at": fetched_at,
        "http_status": http_status,
        "ids": track_ids,
        "audio_features": audio_features,
    }


def note(target_no, tracks_added, complete=None):
    return {
        "target_no": target_no,
        "playlist_id": f"target-{target_no}",
        "tracks_added": tracks_added,
        "complete": complete,
        "saved_at": FETCHED_AT,
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_table(folder, table_name, rows, file_name=None):
    """Write rows of the named input table as one Parquet file, and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = get_table_path(str(folder), file_name or table_name)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def write_data_folder(folder, tables):
    """Write all input tables to a folder and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_output_text(location):
    """Read and concatenate all part files under an export location, sorted by path."""
    return b"".join(
        path.read_bytes() for path in sorted(Path(location).rglob("part-*"))
    ).decode()


def read_json_records(location):
    return [json.loads(line) for line in read_output_text(location).split("\n") if line]


@contextmanager
def stop_before_writing(table_name, after_writes=0):
    """Inject a failure before a write to the named table and assert that the block raises it."""
    write_counter = count()

    def inject_failure(write):
        def wrapper(table, *args):
            if (
                Path(table.location).name == table_name
                and next(write_counter) >= after_writes
            ):
                raise RuntimeError("stopped by the test")
            return write(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", inject_failure(Table._write))
        patch.setattr(ExportFolder, "replace", inject_failure(ExportFolder.replace))
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_reference_sql(data_dir, statement):
    """Run a DuckDB statement against a data folder and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sorted_rows = [
        _sort_rows(zip(*table.to_pydict().values(), strict=True))
        for table in (actual, expected)
    ]
    for got, wanted in zip(*sorted_rows, strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted
