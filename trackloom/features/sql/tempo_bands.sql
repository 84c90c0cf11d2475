WITH bands AS (
    SELECT ['Very Slow (<80 BPM)', 'Slow (80-99 BPM)', 'Moderate (100-119 BPM)',
            'Upbeat (120-139 BPM)', 'Fast (140-159 BPM)', 'Very Fast (160+ BPM)']
            [1 + len(list_filter([80, 100, 120, 140, 160], lambda cut: tempo >= cut))]
        AS tempo_category
    FROM audio_features
    WHERE tempo IS NOT NULL
)
SELECT tempo_category, count(*) AS track_count,
    (2000 * count(*) // sum(count(*)) OVER () + 1) // 2 / 10 AS percentage
FROM bands
GROUP BY tempo_category
