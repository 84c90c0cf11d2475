"""Test that streams converge to the batch result regardless of arrival order or restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_table,
    make_batch,
    entry,
    run_reference_sql,
    stop_before_writing,
    collect_sorted,
    write_table,
)
from trackloom.plain_sql import load_sql
from trackloom.sources import readers, tables
from trackloom.sources.folder import get_table_path
from trackloom.sources.tables import Table
from trackloom.streaming import features, pages, weights

# Source and sink table names for each stream.
STREAMS = {
    pages.stream_load_pages: ("playlist_pages", "entries"),
    features.stream_feature_upsert: ("feature_batches", "features"),
    weights.stream_track_weights: ("tracks", "weights"),
    weights.stream_monthly_duplication: ("tracks", "months"),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, awkward_folder, tmp_path, output, monkeypatch, stream
):
    source_table, sink_table = STREAMS[stream]
    rows = pq.read_table(get_table_path(awkward_folder, source_table)).to_pylist()
    random.Random(1).shuffle(rows)
    landing_dir = tmp_path / "landing"
    run = partial(stream, spark, str(landing_dir), output, files_per_batch=1)
    if stream is features.stream_feature_upsert:
        run = partial(
            run, starting_features=get_table_path(awkward_folder, "audio_features")
        )
    monkeypatch.setattr(tables, "WRITES_PER_CHECK", 1)
    monkeypatch.setattr(tables, "MAX_WRITES", 1)

    for n in range(3):
        write_table(landing_dir, source_table, rows[n::4], f"file-{n}")
    # These writes include compactions, after which an already committed micro-batch is replayed.
    with stop_before_writing(sink_table, after_writes=2):
        run()
    write_table(landing_dir, source_table, rows[3::4], "late-file")
    with stop_before_writing(sink_table, after_writes=1):
        run()
    run()

    versions = set(Path(output, sink_table).iterdir())
    expected = run_reference_sql(awkward_folder, load_sql(stream.__name__))
    assert_same_table(run().select(expected.column_names).toArrow(), expected)
    assert set(Path(output, sink_table).iterdir()) == versions
    assert len(Table(spark, f"{output}/{sink_table}").current_folders()) == 1


def test_invalid_pages_and_items_are_quarantined(spark, awkward_folder, output):
    pages.stream_load_pages(
        spark, get_table_path(awkward_folder, "playlist_pages"), output
    )
    quarantine_df = Table(spark, f"{output}/quarantine").read().drop("raw_text", "file")
    expected = run_reference_sql(awkward_folder, load_sql("quarantine_items"))
    assert_same_table(quarantine_df.toArrow(), expected)


def test_polling_stream_starts_empty_and_ingests_new_json_lines(
    spark, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch_file(batch_id, tempo):
        record = make_batch(batch_id, ["007"], [{"tempo": tempo}])
        staging_path = tmp_path / "unfinished"
        staging_path.write_text(json.dumps(record, default=datetime.isoformat))
        staging_path.rename(landing_dir / f"{batch_id}.json")

    def wait_for_tempo(tempo):
        deadline = time.monotonic() + 60
        features_table = Table(
            spark, f"{output}/features", "track_id STRING, tempo DOUBLE"
        )
        while collect_sorted(features_table.read_or_empty(), "tempo") != [(tempo,)]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        options = {"file_format": "json", "poll_seconds": 1}
        job = pool.submit(
            features.stream_feature_upsert, spark, str(landing_dir), output, **options
        )
        try:
            while not (spark.streams.active or job.done()):
                time.sleep(0.1)
            write_batch_file(1, 90.0)
            wait_for_tempo(90.0)
            write_batch_file(2, 120.0)
            wait_for_tempo(120.0)
            spark.streams.active[0].processAllAvailable()
        finally:
            while not job.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.2)
    assert collect_sorted(job.result(), "track_id", "tempo") == [("007", 120.0)]


def test_small_changes_do_not_trigger_compaction_of_large_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_CHECK", 2)
    table = Table(spark, output, "id LONG")
    folder_counts = []
    for row_count in (100_000, 1, 1, 150_000, 1):
        table.change(spark.range(row_count), spark.range(row_count))
        table.compact_if_due()
        folder_counts.append(len(table.current_folders()))
    assert folder_counts == [1, 2, 3, 4, 1]
    assert table.read().count() == 150_000


def test_stream_defaults_to_rocksdb_and_splits_backlog_into_micro_batches(
    spark, tmp_path, output, monkeypatch
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    monkeypatch.setattr(readers, "BATCH_BYTES_PER_CORE", 1)
    for n in range(3):
        write_table(tmp_path / "landing", "tracks", [entry("p", "a")], f"file-{n}")
    weights_df = weights.stream_track_weights(spark, str(tmp_path / "landing"), output)

    assert collect_sorted(weights_df, "id", "weight") == [("a", 3)]
    offset_files = list(Path(output, "checkpoints/weights/offsets").glob("[0-9]*"))
    assert (
        len(offset_files) == 3
        and "RocksDBStateStoreProvider" in offset_files[0].read_text()
    )
    assert "RocksDB" not in spark.conf.get(provider_key)
