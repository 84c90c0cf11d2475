-- The weight of each track in each playlist, and when it first entered.
SELECT playlist_source, id, count(*) AS weight, min(added_at) AS first_added
FROM tracks
GROUP BY ALL
