"""Test versioned tables, scratch storage and landing file readers."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import item, collect_sorted
from trackloom.sources import readers, schemas
from trackloom.sources.exports import ExportFolder
from trackloom.sources.formats import JSON_LINES
from trackloom.sources.scratch import materialize, make_scratch_path
from trackloom.sources.tables import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id BIGINT")


def test_replace_supersedes_earlier_writes_and_append_adds_rows(spark, table):
    assert not table.exists()
    assert collect_sorted(table.read_or_empty()) == []
    table.append(spark.range(1))
    assert collect_sorted(table.append(spark.range(1, 2))) == [(1,)]
    snapshot_df = table.read()
    table.replace(table.read().select((col("id") + 10).alias("id")))
    table.append(spark.range(1))
    assert collect_sorted(table.read()) == [(0,), (10,), (11,)]
    assert collect_sorted(snapshot_df) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [(0,), (1,)]
    table.append(spark.range(1))
    assert collect_sorted(table.read()) == [(0,), (0,), (1,)]


def test_uncommitted_writes_are_ignored(spark, table):
    table.replace(spark.range(1))
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(5).write.options(**no_marker_options).parquet(
        f"{table.location}/v00000002-full"
    )
    assert collect_sorted(table.read()) == [(0,)]


def test_unversioned_parquet_is_readable_but_not_overwritten(spark, table):
    spark.range(2).write.parquet(table.location)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(1))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_change_deletes_only_previously_written_rows(spark, table):
    table.replace(spark.range(4))
    table.change(spark.range(2), spark.range(1), label="first")
    table.append(spark.range(1, 2))
    table.change(spark.range(3, 9), spark.range(0))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    assert table.has_write("first") and not table.has_write("id")


def test_cloned_table_is_isolated_from_later_source_writes(spark, table, output):
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    clone = Table(spark, output, table.schema)
    clone.start_from(table.location)
    table.replace(spark.range(7, 8))
    clone.change(spark.range(1), spark.range(2, 3))
    assert (collect_sorted(table.read()), collect_sorted(clone.read())) == (
        [(7,)],
        [(1,), (2,)],
    )


def test_export_replaces_previous_files_and_rejects_unmanaged_directories(
    spark, table, output
):
    for row_count in (5, 2, 3):
        ExportFolder(spark, output, JSON_LINES).replace(spark.range(row_count))
    assert collect_sorted(spark.read.json(output, recursiveFileLookup=True)) == [
        (0,),
        (1,),
        (2,),
    ]
    spark.range(1).write.parquet(table.location)
    with pytest.raises(FileExistsError):
        ExportFolder(spark, table.location, JSON_LINES).replace(spark.range(1))


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_manifest_is_read_from_text_file(spark, tmp_path):
    manifest_path = tmp_path / "playlists.txt"
    manifest_path.write_bytes("\ufeff007\r\n# old\n\n b".encode())
    lines_df = readers.read_manifest(spark, str(manifest_path))
    assert collect_sorted(lines_df) == [(1, "007"), (2, "# old"), (3, ""), (4, " b")]


def test_page_bodies_may_be_nested_json_or_text(spark, tmp_path):
    body = {"items": [item("t1")]}
    metadata = {
        "playlist_id": "007",
        "page_offset": 0,
        "fetched_at": "2026-01-01T10:00:00",
    }
    records = [
        {**metadata, "page_id": 1, "body": body},
        {**metadata, "page_id": 2, "body": json.dumps(body)},
    ]
    (tmp_path / "pages.json").write_text("\n".join(map(json.dumps, records)))
    pages = readers.read_records(spark, str(tmp_path), schemas.PAGES).collect()
    assert [(p.playlist_id, p.fetched_at, json.loads(p.body)) for p in pages] == [
        ("007", datetime(2026, 1, 1, 10), body)
    ] * 2


@pytest.mark.parametrize("file_format", ["parquet", "json"])
@pytest.mark.parametrize(("subfolder", "day"), [("2026/01", None), ("day=007", "007")])
def test_records_are_read_from_nested_and_partitioned_directories(
    spark, tmp_path, file_format, subfolder, day
):
    spark.range(1).write.save(str(tmp_path / subfolder), file_format)
    assert collect_sorted(
        readers.read_records(spark, str(tmp_path), "id LONG, day STRING")
    ) == [(0, day)]


def test_versioned_table_is_rejected_as_landing_directory(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="landing folder"):
        readers.stream_raw_records(spark, table.location, table.schema)


def test_read_pages_supports_one_file_per_response(spark, tmp_path):
    body = json.dumps({"items": [item("t1")]}, indent=2)
    partition_dir = tmp_path / "playlist_id=007" / "page_offset=100"
    partition_dir.mkdir(parents=True)
    (partition_dir / "first.json").write_text(body)
    (partition_dir / "retry.json").write_text(body)
    pages_df = readers.read_pages(spark, str(tmp_path))
    assert (
        collect_sorted(pages_df, "playlist_id", "page_offset", "body")
        == [("007", 100, body)] * 2
    )
    assert len(set(collect_sorted(pages_df, "page_id"))) == 2


def test_snapshots_are_read_as_whole_files(spark, tmp_path):
    body = json.dumps({"tracks": [item("t1")]}, indent=2)
    (tmp_path / "playlist_a b+é.json").write_text(body)
    assert collect_sorted(readers.read_snapshots(spark, str(tmp_path))) == [
        ("playlist_a b+é.json", body)
    ]


def test_feature_checkpoints_use_file_modification_time(spark, tmp_path):
    saved_at = datetime(2026, 2, 1, 12)
    path = Path(tmp_path, "features.json")
    path.write_text("{}")
    os.utime(path, (0, saved_at.replace(tzinfo=timezone.utc).timestamp()))
    checkpoints_df = readers.read_feature_checkpoints(spark, str(tmp_path))
    assert collect_sorted(checkpoints_df, "saved_at", "body") == [(saved_at, "{}")]
