-- uses: playlist_weights
WITH bins AS (
    SELECT unnest(range(50))::INT AS bin, median(weight) AS median_weight,
        min(weight) - if(min(weight) = max(weight), 0.5, 0) AS a,
        max(weight) + if(min(weight) = max(weight), 0.5, 0) AS z
    FROM playlist_weights
    HAVING count(*) > 0
)
SELECT bin, a + bin * (z - a) / 50 AS lo, a + (bin + 1) * (z - a) / 50 AS hi,
    (SELECT count(*) FROM playlist_weights WHERE 50 * (weight - a) >= bin * (z - a)
        AND (50 * (weight - a) < (bin + 1) * (z - a) OR bin = 49)) AS track_count,
    median_weight
FROM bins
