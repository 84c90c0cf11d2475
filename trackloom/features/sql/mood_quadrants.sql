SELECT
    if(energy > 0.5, if(valence > 0.5, 'Happy & Energetic', 'Angry & Intense'),
        if(valence > 0.5, 'Chill & Happy', 'Sad & Calm')) AS mood_quadrant,
    count(*) AS track_count,
    (2000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 10 AS percentage,
    round(avg(tempo)::DECIMAL(18, 9), 1)::DOUBLE AS avg_bpm
FROM audio_features
WHERE energy IS NOT NULL AND valence IS NOT NULL
GROUP BY mood_quadrant
