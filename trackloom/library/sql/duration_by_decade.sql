-- uses: dated_entries
WITH boxed AS (
    SELECT decade, duration_ms,
        quantile_cont(duration_ms::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY decade) AS q
    FROM dated_entries
    WHERE duration_ms IS NOT NULL
), fenced AS (
    SELECT *,
        duration_ms BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM boxed
)
SELECT decade, count(*) AS entries, q[1] / 60000 AS q1, q[2] / 60000 AS median, q[3] / 60000 AS q3,
    min(duration_ms) FILTER (inside) / 60000 AS whisker_lo,
    max(duration_ms) FILTER (inside) / 60000 AS whisker_hi,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY decade, q
