-- uses: entry_genres
WITH sound AS (
    SELECT playlist_source, count(*) AS entries, count(track_id) AS with_features,
        avg(tempo) AS avg_tempo, avg(energy) AS avg_energy,
        avg(danceability) AS avg_danceability, avg(valence) AS avg_valence
    FROM tracks LEFT JOIN audio_features ON track_id = id
    GROUP BY playlist_source
), leading_genres AS (
    SELECT playlist_source, genre, count(*) AS entries
    FROM entry_genres
    GROUP BY playlist_source, genre
    QUALIFY row_number() OVER (PARTITION BY playlist_source ORDER BY count(*) DESC, genre) = 1
)
SELECT sound.*, g.genre AS top_genre, coalesce(g.entries, 0) AS top_genre_entries
FROM sound LEFT JOIN leading_genres g USING (playlist_source)
