-- uses: source_summary library_stats overlap_degree shared_tracks duplicated_tracks
-- uses: artist_counts release_years
SELECT section, row_count, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'source_summary', count(*), max(duplicates) FILTER (is_total) FROM source_summary
    UNION ALL SELECT 'library_stats', count(*), max(unique_tracks) FROM library_stats
    UNION ALL SELECT 'overlap_degree', count(*), sum(track_count) FROM overlap_degree
    UNION ALL SELECT 'shared_tracks', count(*), count(DISTINCT id) FROM shared_tracks
    UNION ALL SELECT 'duplicated_tracks', count(*), sum(weight) FROM duplicated_tracks
    UNION ALL SELECT 'artist_counts', count(*), sum(total_entries) FROM artist_counts
    UNION ALL SELECT 'release_years', count(*), sum(track_count) FROM release_years
) AS sections(section, row_count, total)
