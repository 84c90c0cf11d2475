SELECT key,
    if(key >= 0, ['C', 'C#', 'D', 'D#', 'E', 'F', 'F#', 'G', 'G#', 'A', 'A#', 'B'][key + 1], NULL)
        AS key_name,
    count(*) AS track_count,
    (2000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 10 AS percentage
FROM audio_features
WHERE key IS NOT NULL
GROUP BY key
