"""Tests for parameterized and ad hoc queries through the Python API and the CLI."""

import json

import pytest
from pyspark.errors import ParseException

from tests.support import FETCHED_AT, entry, make_df, collect_sorted, write_data_folder
from trackloom import cli
from trackloom.explore import queries
from trackloom.explore.adhoc import run_sql
from trackloom.explore.raw_items import JsonField
from trackloom.plans import questions
from trackloom.sources.folder import get_table_path
from trackloom.sources.tables import Table
from trackloom.weights.queries import track_weights


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    raw_json = json.dumps(
        {"track": {"name": 'say "hi"', "disc": 2, "ids": {"a": None}, "x": None}}
    )
    tables = {
        "tracks": [
            entry("it's", "t1", name="Alpha", popularity=81),
            entry("it's", "t1", name="Alpha", popularity=80),
            entry("other", "t2", name="Beta", artist="The Alphas"),
            entry("other", "T1", name="Gamma"),
        ],
        "audio_features": [{"track_id": "t1", "tempo": 99.5}],
        "raw_playlist_items": [
            {"id": 1, "raw_json": raw_json, "fetched_at": FETCHED_AT}
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("explore"), tables)


def test_lookup_by_id_or_ids_matches_exactly(spark, folder):
    assert collect_sorted(queries.lookup_tracks(spark, folder, "t1"), "id") == [
        ("t1",),
        ("t1",),
    ]
    assert collect_sorted(queries.lookup_tracks(spark, folder, ["T1", "t"]), "id") == [
        ("T1",)
    ]
    assert collect_sorted(queries.lookup_tracks(spark, folder, [])) == []


def test_search_matches_title_and_artist(spark, folder):
    matches_df = queries.search_tracks(spark, folder, "ALPH")
    assert collect_sorted(matches_df, "ordinal", "name") == [(1, "Beta"), (2, "Alpha")]


@pytest.mark.parametrize(
    ("playlist", "tracks"), [(None, 3), ("", 3), ("it's", 1), ("%", 0)]
)
def test_track_weights_treats_playlist_id_as_literal(spark, folder, playlist, tracks):
    assert track_weights(spark, folder, playlist).count() == tracks


def test_json_project_extracts_paths_as_text_or_json(spark, folder):
    paths = ["$.track.name", "$.track.disc", "$.track.ids", "$.track.x", "$.Track"]

    def extract_fields(as_document):
        fields = {path: JsonField(path, as_document) for path in paths}
        return collect_sorted(queries.json_project(spark, folder, fields))

    assert extract_fields(as_document=False) == [
        (1, 'say "hi"', "2", '{"a":null}', None, None)
    ]
    assert extract_fields(as_document=True) == [
        (1, '"say \\"hi\\""', "2", '{"a":null}', None, None)
    ]


def test_sql_exposes_both_tables_and_preserves_row_order(spark, folder):
    query = """
        WITH ids AS (SELECT DISTINCT id FROM tracks)
        SELECT id, tempo, '{x}' FROM ids LEFT JOIN audio_features ON id = track_id ORDER BY id DESC;
    """
    rows = queries.adhoc_sql(spark, folder, query).collect()
    assert rows == [("t2", None, "{x}"), ("t1", 99.5, "{x}"), ("T1", None, "{x}")]
    assert not spark.catalog.tableExists("tracks")


def test_sql_binds_parameters(spark):
    entries_df = make_df(spark, "tracks", [entry("it's", "t1"), entry("other", "t2")])
    query = "SELECT id FROM tracks WHERE playlist_source = :playlist -- a comment"
    result_df = run_sql(
        entries_df, make_df(spark, "audio_features", []), query, playlist="it's"
    )
    assert collect_sorted(result_df) == [("t1",)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO tracks SELECT * FROM tracks",
        "DROP VIEW tracks",
        "SELECT 1; DELETE FROM tracks",
        "EXPLAIN DROP VIEW tracks",
    ],
)
def test_sql_rejects_write_statements(spark, folder, statement):
    with pytest.raises(ParseException):
        queries.adhoc_sql(spark, folder, statement)


def test_describe_tables_covers_both_tables(spark, folder):
    columns = collect_sorted(
        questions.describe_tables(spark, get_table_path(folder, "tracks"))
    )
    assert ("tracks", "added_at", 12, "timestamp_ntz", 4, 4) in columns
    assert ("audio_features", "tempo", 12, "double", 0, 0) in columns


def test_sql_accepts_read_only_statements(spark, folder):
    def run_query(statement):
        return collect_sorted(queries.adhoc_sql(spark, folder, statement))

    assert ("added_at", "timestamp_ntz", None) in run_query("DESCRIBE tracks")
    assert len(run_query("-- columns\ndesc table audio_features;")) == 15
    assert run_query("DESCRIBE QUERY SELECT id FROM tracks") == [("id", "string", None)]
    assert "Scan parquet" in run_query("EXPLAIN FORMATTED SELECT id FROM tracks")[0][0]
    assert run_query("SELECT ';-- kept'; -- it's done\n/* really */") == [(";-- kept",)]


def test_cli_passes_typed_options_to_job(spark, folder, output, capsys):
    options = ["--run-date", "2026-05-04", "--part-size", "2", "--go-ahead"]
    cli.main(["merge", get_table_path(folder, "tracks"), output, *options])
    assert "Master Library 2026-05-04 (Part 2)" in capsys.readouterr().out
    assert Table(spark, f"{output}/batches").exists()


def test_cli_saves_named_query_result(spark, folder, output):
    cli.main(["--show", "0", "query", "source_counts", folder, "--output", output])
    assert collect_sorted(Table(spark, output).read()) == [
        ("it's", 2, 1),
        ("other", 2, 2),
    ]


@pytest.mark.parametrize("command", [["query", "nothing"], ["search", "nowhere"]])
def test_cli_reports_unknown_query_or_missing_input(spark, command):
    with pytest.raises(SystemExit, match="There is no"):
        cli.main([*command, "x"])
