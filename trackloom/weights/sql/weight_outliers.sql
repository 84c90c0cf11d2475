WITH weights AS (
    SELECT playlist_source, id, name, artist, count(*) OVER track AS weight
    FROM tracks
    WINDOW track AS (PARTITION BY playlist_source, id)
    QUALIFY row_number() OVER (track ORDER BY name, artist) = 1 AND weight > 1
), quartiles AS (
    SELECT playlist_source, quantile_cont(weight, 0.25) AS q1, quantile_cont(weight, 0.75) AS q3,
        max(weight) AS max_weight
    FROM weights
    GROUP BY playlist_source
)
SELECT weights.*, q3 + 1.5 * (q3 - q1) AS fence, max_weight
FROM weights JOIN quartiles USING (playlist_source)
WHERE weight > fence
