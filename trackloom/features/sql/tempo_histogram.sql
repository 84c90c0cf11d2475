WITH bins AS (
    SELECT unnest(range(40))::INT AS bin,
        min(tempo) - if(min(tempo) = max(tempo), 0.5, 0) AS a,
        max(tempo) + if(min(tempo) = max(tempo), 0.5, 0) AS z
    FROM audio_features
    HAVING count(tempo) > 0
)
SELECT bin, a + bin * (z - a) / 40 AS lo, a + (bin + 1) * (z - a) / 40 AS hi,
    (SELECT count(tempo) FROM audio_features
    WHERE least(floor((tempo - a) * 40 / (z - a)), 39) = bin) AS track_count
FROM bins
