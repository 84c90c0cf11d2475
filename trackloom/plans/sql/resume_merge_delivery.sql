-- uses: merge_library
WITH placed AS (
    SELECT *,
        pos_in_part
            - (SELECT coalesce(max(tracks_added), 0) FROM write_progress WHERE target_no = part_no)
            AS ahead
    FROM merge_library
    WHERE part_no NOT IN (SELECT target_no FROM write_progress WHERE complete)
)
SELECT part_no, (ahead // 100)::INT AS batch_no, min(pos_in_part) AS first_pos,
    count(*)::INT AS track_count, string_agg(uri, ',' ORDER BY ordinal) AS uris
FROM placed
WHERE ahead >= 0
GROUP BY part_no, ahead // 100
