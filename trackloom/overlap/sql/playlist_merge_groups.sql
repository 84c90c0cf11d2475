-- uses: similar_playlists
WITH RECURSIVE links AS (
    SELECT playlist_a AS here, playlist_b AS there FROM similar_playlists
    UNION ALL SELECT playlist_b, playlist_a FROM similar_playlists
), reachable AS (
    SELECT playlist_source, playlist_source AS reached FROM tracks
    UNION SELECT playlist_source, there FROM reachable JOIN links ON here = reached
), grouped AS (
    SELECT playlist_source, min(reached) AS group_id FROM reachable GROUP BY playlist_source
), sizes AS (
    SELECT group_id, count(DISTINCT playlist_source) AS group_size, count(*) AS group_entries,
        count(DISTINCT id) AS group_tracks
    FROM tracks JOIN grouped USING (playlist_source)
    GROUP BY group_id
)
SELECT * FROM grouped JOIN sizes USING (group_id)
