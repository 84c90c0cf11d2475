WITH vals AS (
    SELECT DISTINCT id, popularity AS v FROM tracks WHERE popularity IS NOT NULL
), bins AS (
    SELECT unnest(range(50))::INT AS bin, avg(v) AS mean,
        min(v) - if(min(v) = max(v), 0.5, 0) AS a, max(v) + if(min(v) = max(v), 0.5, 0) AS z
    FROM vals
    HAVING count(*) > 0
)
SELECT bin, a + bin * (z - a) / 50 AS lo, a + (bin + 1) * (z - a) / 50 AS hi,
    (SELECT count(*) FROM vals WHERE 50 * (v - a) >= bin * (z - a)
        AND (50 * (v - a) < (bin + 1) * (z - a) OR bin = 49)) AS track_count,
    mean
FROM bins
