SELECT id, name, artist AS primary_artist, count(*) OVER (PARTITION BY id) AS duplicate_count
FROM tracks
QUALIFY duplicate_count > 1
