"""Test the physical plan properties that determine how queries scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_table, run_reference_sql
from trackloom.named_queries import discover_queries
from trackloom.plain_sql import SQL_FILES, load_sql

QUERIES = discover_queries()

# Queries that bypass Spark's broadcast threshold, and why each broadcast is bounded in size.
BOUNDED_BROADCASTS = {
    "analysis_document": "one row per member of the document",
    "duration_by_decade": "one row per decade",
    "duration_extremes": "the 40 listed tracks",
    "isrc_variants": "the top 20 codes",
    "isrc_variant_values": "the top 20 codes",
    "mood_clusters": "one row per cluster",
    "load_playlists": "a manifest that was counted first",
    "load_report": "a manifest that was counted first",
    "resume_playlist_load": "a manifest that was counted first",
    "full_merge_run": "a manifest that was counted first",
}


def get_physical_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


@pytest.fixture
def run(spark, awkward_folder, monkeypatch):
    """Provide a runner that returns a query's result and the plans for the result and all writes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_write_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    def run_query(name):
        result_df = QUERIES[name](spark, awkward_folder)
        return result_df, "\n".join([*plans, get_physical_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write_plan)
    return run_query


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", QUERIES)
def test_cluster_plan_is_scalable_and_matches_reference_sql(run, awkward_folder, name):
    result_df, plans = run(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert ("BroadcastExchange" in plans) == (name in BOUNDED_BROADCASTS)
    if name in SQL_FILES:
        assert_same_table(
            result_df.toArrow(), run_reference_sql(awkward_folder, load_sql(name))
        )


@pytest.mark.parametrize(
    ("name", "pushed_filter", "columns"),
    [
        ("lookup_tracks", "GreaterThan(popularity,80)", 4),
        ("pair_membership", "In(playlist_source, [playlist_1,playlist_2])", 2),
        ("tempo_bands", "IsNotNull(tempo)", 1),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    run, name, pushed_filter, columns
):
    _, plan = run(name)
    assert pushed_filter in re.search("PushedFilters: (.*)", plan)[1]
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == columns


@pytest.mark.parametrize(
    "name", ["load_playlists", "reload_playlists", "missing_pages"]
)
def test_page_bodies_are_parsed_once(run, name):
    _, plans = run(name)
    assert (
        plans.count(
            "from_json(StructField(document,ArrayType(StructType(StructField(items"
        )
        == 1
    )


def test_deduplication_applies_partial_limit_before_single_shuffle(run):
    _, plan = run("dedup_tracks")
    assert count_operators(plan, "Exchange") == 1
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    "name", ["merge_library", "shared_tracks", "feature_request_batches"]
)
def test_global_row_numbering_avoids_window_operator(run, name):
    _, plans = run(name)
    assert count_operators(plans, "Window") == 0


def capture_executed_plans(spark, data_dir, query_name):
    """Return the plan of every action a query runs, including those triggered while building it."""

    def list_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_id = list_executions().last().executionId()
    original_mode = spark.conf.get("spark.sql.ui.explainMode")
    spark.conf.set("spark.sql.ui.explainMode", "formatted")
    try:
        QUERIES[query_name](spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.ui.explainMode", original_mode)
    reversed_executions = list_executions().reverseIterator()
    plans = []
    while (execution := reversed_executions.next()).executionId() > baseline_id:
        plans.append(execution.physicalPlanDescription())
    return plans


def find_entry_scans(plans):
    nodes = (node for plan in plans for node in plan.split("\n\n"))
    return [
        node for node in nodes if "Scan parquet" in node and "/tracks.parquet" in node
    ]


@pytest.mark.parametrize(
    "name", ["analyze_library", "export_analysis_json", "analysis_document"]
)
def test_reports_share_three_entry_scans(spark, awkward_folder, as_on_a_cluster, name):
    assert (
        len(find_entry_scans(capture_executed_plans(spark, awkward_folder, name))) == 3
    )


def test_playlist_comparison_pushes_playlist_filter_to_every_scan(
    spark, awkward_folder, as_on_a_cluster
):
    scans = find_entry_scans(
        capture_executed_plans(spark, awkward_folder, "weights_with_membership")
    )
    assert scans and all("EqualTo(playlist_source,playlist_" in scan for scan in scans)


def test_merge_scans_entries_once_and_writes_no_scratch_copy(spark, awkward_folder):
    plans = capture_executed_plans(spark, awkward_folder, "merge_library")
    written_tables = re.findall(
        r"Arguments: file:\S*?/trackloom-\w+/[\w-]+/?(\w*)", "".join(plans)
    )
    assert len(find_entry_scans(plans)) == 1 and set(written_tables) == {
        "plan",
        "parts",
        "batches",
        "progress",
    }
