-- Each track id once, under its least name and artist, in library order.
WITH least AS (
    SELECT id, name, artist, count(*) OVER (PARTITION BY id) AS weight
    FROM tracks
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, artist) = 1
)
SELECT *, row_number() OVER (ORDER BY name, artist, id) AS ordinal FROM least
