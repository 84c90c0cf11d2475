WITH heard AS (
    SELECT f.* FROM tracks JOIN audio_features f ON track_id = id
), counts AS (
    SELECT count(*) AS n,
        round(avg(tempo)::DECIMAL(18, 9), 1)::DOUBLE AS avg_bpm,
        median(tempo) AS median_bpm, min(tempo) AS min_bpm, max(tempo) AS max_bpm,
        [avg(energy), avg(danceability), avg(valence), avg(acousticness), avg(instrumentalness)]
            AS raw_means,
        [count(*) FILTER (energy > 0.7), count(*) FILTER (danceability > 0.7),
            count(*) FILTER (valence > 0.6), count(*) FILTER (valence < 0.4),
            count(*) FILTER (acousticness > 0.7), count(*) FILTER (instrumentalness > 0.5),
            count(*) FILTER (mode = 1)] AS hits
    FROM heard
), rounded AS (
    SELECT *,
        list_transform(raw_means, lambda m: round(m::DECIMAL(18, 12), 3)::DOUBLE) AS means,
        list_transform(hits, lambda k: (2000 * k + n) // nullif(2 * n, 0) / 10) AS shares
    FROM counts
)
SELECT avg_bpm, median_bpm, min_bpm, max_bpm,
    means[1] AS avg_energy, shares[1] AS high_energy_percent,
    means[2] AS avg_danceability, shares[2] AS danceable_percent,
    means[3] AS avg_valence, shares[3] AS happy_percent, shares[4] AS sad_percent,
    means[4] AS avg_acousticness, shares[5] AS acoustic_percent,
    means[5] AS avg_instrumentalness, shares[6] AS instrumental_percent,
    (SELECT key FROM heard WHERE key IS NOT NULL GROUP BY key ORDER BY count(*) DESC, key LIMIT 1)
        AS most_common_key,
    shares[7] AS major_key_percent
FROM rounded
