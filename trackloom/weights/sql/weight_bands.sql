-- uses: playlist_weights
SELECT playlist_source,
    CASE WHEN weight > 20 THEN '20+' WHEN weight > 10 THEN '11-20' WHEN weight > 6 THEN '7-10'
        WHEN weight > 3 THEN '4-6' WHEN weight > 1 THEN '2-3' ELSE '1 (unique)'
    END AS weight_bucket,
    count(*) AS track_count, sum(weight)::BIGINT AS total_occurrences
FROM playlist_weights
GROUP BY ALL
