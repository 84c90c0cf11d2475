WITH vals AS (SELECT DISTINCT id, duration_ms AS v FROM tracks WHERE duration_ms > 0)
SELECT bin::INT AS bin, bin / 6 AS lo, (bin + 1) / 6 AS hi,
    (SELECT count(*) FROM vals WHERE v // 10000 = bin OR (v = 600000 AND bin = 59)) AS track_count,
    (SELECT avg(v) / 60000 FROM vals) AS mean
FROM range(60) AS bins(bin)
