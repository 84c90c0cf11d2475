SELECT avg(COLUMNS(* EXCLUDE (track_id))) AS 'avg_\0',
    min(tempo) AS min_tempo, max(tempo) AS max_tempo, count(track_id) AS tracks_with_features
FROM (
    SELECT track_id, tempo, energy, danceability, valence, acousticness, instrumentalness,
        speechiness, liveness
    FROM audio_features
)
