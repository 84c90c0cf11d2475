-- uses: merge_library
SELECT part_no, batch_no, min(pos_in_part) AS first_pos, count(*)::INT AS track_count,
    string_agg(uri, ',' ORDER BY ordinal) AS uris
FROM merge_library
GROUP BY ALL
