"""Tests that approximate queries stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_reference_sql, collect_sorted
from trackloom.features.queries import approx_feature_quantiles
from trackloom.library.queries import approx_library_growth
from trackloom.merge.queries import approx_merge_sizes

EXACT_GROWTH_SQL = """
    SELECT month, count(*), count(DISTINCT id), count(DISTINCT artist_id), count(DISTINCT album_id)
    FROM (SELECT DISTINCT date_trunc('month', added_at)::DATE AS month FROM tracks)
    JOIN tracks ON added_at < month + INTERVAL 1 MONTH
    GROUP BY month ORDER BY month
"""
EXACT_MERGE_SIZES_SQL = """
    SELECT owner_id, count(DISTINCT playlist_id), count(*), count(DISTINCT id)
    FROM tracks JOIN playlists ON playlist_id = playlist_source
    WHERE owner_id IS NOT NULL
    GROUP BY owner_id ORDER BY owner_id
"""
SORTED_MEASURES_SQL = """
    SELECT playlist_source, measure, list(value ORDER BY value)
    FROM (
        SELECT playlist_source, 'duration_ms' AS measure, duration_ms AS value FROM tracks
        UNION ALL
        SELECT playlist_source, 'tempo', tempo FROM tracks JOIN audio_features ON track_id = id
    )
    WHERE value IS NOT NULL
    GROUP BY ALL ORDER BY ALL
"""


def zip_with_exact(approx_df, data_folder, exact_sql):
    exact = [
        tuple(row.values())
        for row in run_reference_sql(data_folder, exact_sql).to_pylist()
    ]
    return zip(collect_sorted(approx_df), exact, strict=True)


def test_approx_library_growth_is_within_tolerance(spark, data_folder):
    approx_df = approx_library_growth(spark, data_folder)
    for actual, exact in zip_with_exact(approx_df, data_folder, EXACT_GROWTH_SQL):
        assert actual[:2] == exact[:2]
        assert actual[2:] == pytest.approx(exact[2:], rel=0.03)


def test_approx_merge_sizes_are_within_tolerance(spark, data_folder):
    approx_df = approx_merge_sizes(spark, data_folder)
    for actual, exact in zip_with_exact(approx_df, data_folder, EXACT_MERGE_SIZES_SQL):
        entries, unique_tracks, duplicates, parts = actual[2:]
        assert actual[:3] == exact[:3]
        assert unique_tracks == pytest.approx(exact[3], rel=0.03)
        assert duplicates == entries - unique_tracks >= 0
        assert parts == -(-unique_tracks // 10_000)


def test_approx_feature_quantiles_are_within_rank_tolerance(spark, data_folder):
    approx_df = approx_feature_quantiles(spark, data_folder)
    for actual, (playlist, measure, values) in zip_with_exact(
        approx_df, data_folder, SORTED_MEASURES_SQL
    ):
        assert actual[:3] == (playlist, measure, len(values))
        for p, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), actual[3:], strict=True):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - p * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )
