"""Test the files written by report and export jobs, reading them without Spark where possible."""

import csv
import io
import json
import logging

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_table,
    entry,
    read_json_records,
    run_reference_sql,
    collect_sorted,
    write_table,
    read_output_text,
)
from trackloom.plain_sql import load_sql
from trackloom.plans import exports
from trackloom.plans.document import publish_analysis_document
from trackloom.plans.report import analyze_library
from trackloom.sources.folder import read_table, get_table_path
from trackloom.sources.tables import Table


def expected_rows(data_dir, query_name):
    return run_reference_sql(data_dir, load_sql(query_name)).to_pylist()


def test_report_sections_match_reference_sql(spark, awkward_folder, output, caplog):
    with caplog.at_level(logging.INFO, "trackloom"):
        report = analyze_library(
            spark, get_table_path(awkward_folder, "tracks"), output
        )
    for section in report._fields:
        section_df = Table(spark, f"{output}/{section}").read()
        assert_same_table(
            section_df.toArrow(), run_reference_sql(awkward_folder, load_sql(section))
        )
    (total,) = (
        row
        for row in expected_rows(awkward_folder, "source_summary")
        if row["is_total"]
    )
    assert (
        f"removes {total['duplicates']} duplicates ({total['dup_pct']}%)" in caplog.text
    )


def test_json_exports_preserve_strings_nulls_and_timestamps(
    spark, awkward_folder, empty_folder, output
):
    result = exports.export_analysis_json(
        spark, get_table_path(awkward_folder, "tracks"), output
    )
    expected = run_reference_sql(awkward_folder, load_sql("dedup_provenance"))
    assert_same_table(result.deduplicated_tracks.toArrow(), expected)
    records = read_json_records(f"{output}/deduplicated_tracks")
    assert all(list(record) == expected.column_names for record in records)
    (summary,) = read_json_records(f"{output}/summary")
    assert [summary["basic_stats"]] == expected_rows(awkward_folder, "combined_stats")
    assert [summary["cross_playlist"]] == expected_rows(awkward_folder, "pair_sizes")
    assert (
        summary["dry_run_report"]["overlap"]["in_both"]
        == summary["cross_playlist"]["in_both"]
    )

    exports.export_analysis_json(spark, get_table_path(empty_folder, "tracks"), output)
    assert read_json_records(f"{output}/deduplicated_tracks") == []


CSV_SYNTAX = st.sampled_from(',"\\\r\n\t #a\0\ufeff\u2028')
CSV_TEXT = st.text(CSV_SYNTAX | st.characters(codec="utf-8"))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT), min_size=40, max_size=60))
@example([('"\0', '\0"')])
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, text_pairs):
    data_dir = tmp_path_factory.mktemp("csv")
    rows = [entry("p", name + "x", name=name, isrc=isrc) for name, isrc in text_pairs]
    entries_path = write_table(data_dir, "tracks", rows)
    output = str(data_dir / "csv")

    exported_rows = (
        exports.export_csv(spark, entries_path, output)
        .select("id", "name", "isrc")
        .collect()
    )
    assert exported_rows == [
        (name + "x", name or None, isrc or None) for name, isrc in text_pairs
    ]
    reader = csv.DictReader(io.StringIO(read_output_text(output), newline=""))
    assert [(row["name"], row["isrc"]) for row in reader] == text_pairs


def test_normalized_catalog_assigns_unique_row_id_to_every_entry(
    spark, awkward_folder, output
):
    catalog = exports.normalize_catalog(
        spark, get_table_path(awkward_folder, "tracks"), output
    )
    source_df = read_table(spark, awkward_folder, "tracks")
    entries = collect_sorted(source_df, "playlist_source", "id", "added_at")
    assert collect_sorted(catalog.playlist_tracks.drop("row_id")) == entries
    assert len(set(collect_sorted(catalog.playlist_tracks, "row_id"))) == len(entries)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_part_files_concatenate_to_single_json_document(spark, data_folder, output):
    input_paths = (
        get_table_path(data_folder, name) for name in ("tracks", "audio_features")
    )
    values_df = publish_analysis_document(spark, *input_paths, output)
    document = json.loads(read_output_text(output))

    tracks = document["deduplicated_tracks"]
    sources = document["sources"]
    assert values_df.count() == 3 + len(tracks) + len(sources)
    assert {t["id"]: (t["name"], t["artist"], t["total_weight"]) for t in tracks} == {
        t["id"]: (t["name"], t["artist"], t["weight"])
        for t in expected_rows(data_folder, "merged_tracks")
    }
    assert (
        sum(source["entries"] for source in sources)
        == document["metadata"]["total_entries"]
    )
    (feature_profile,) = expected_rows(data_folder, "feature_profile")
    assert document["musical_dna"]["audio_features"] == feature_profile

    weights = document["weight_analysis"]
    (pair_sizes,) = expected_rows(data_folder, "pair_sizes")
    assert document["metadata"]["cross_playlist_overlap"] == pair_sizes["in_both"]
    assert sum(weights["distribution"].values()) == pair_sizes["p1_unique"]
    weighted_tracks = expected_rows(data_folder, "weights_with_membership")
    top_weights = sorted(
        (t["playlist1_weight"] for t in weighted_tracks), reverse=True
    )[:50]
    assert [t["playlist1_weight"] for t in weights["top_50"]] == top_weights
    assert weights["weighting_ended"] == {
        row["playlist_source"]: row["cutoff_month"] and row["cutoff_month"].isoformat()
        for row in expected_rows(data_folder, "duplication_cutoff")
        if row["playlist_source"] in ("playlist_1", "playlist_2")
    }
