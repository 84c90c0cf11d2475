-- uses: merge_library
SELECT part_no, part_name, count(*) AS track_count, count(DISTINCT batch_no)::INT AS batch_count
FROM merge_library
GROUP BY ALL
