WITH extremes AS (
    SELECT extreme, id, name, artist, duration_ms, direction * duration_ms AS sort_key
    FROM tracks, (VALUES ('shortest', 1), ('longest', -1)) AS lists (extreme, direction)
    WHERE duration_ms > 0
    QUALIFY row_number() OVER (PARTITION BY extreme, id ORDER BY sort_key, name, artist) = 1
)
SELECT extreme, (row_number() OVER (PARTITION BY extreme ORDER BY sort_key, id))::INT AS ordinal,
    id, name, artist, duration_ms
FROM extremes
QUALIFY ordinal <= 20
