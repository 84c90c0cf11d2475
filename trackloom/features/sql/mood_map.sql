WITH binned AS (
    SELECT least(greatest(ceil(energy * 20) - 1, 0), 19)::INT AS energy_bin,
        least(greatest(ceil(valence * 20) - 1, 0), 19)::INT AS valence_bin, track_id, tempo
    FROM audio_features
    WHERE energy IS NOT NULL AND valence IS NOT NULL
), grid AS (
    SELECT e::INT AS energy_bin, v::INT AS valence_bin FROM range(20) AS x (e), range(20) AS y (v)
)
SELECT energy_bin, valence_bin, count(track_id) AS track_count, avg(tempo) AS avg_bpm
FROM grid LEFT JOIN binned USING (energy_bin, valence_bin)
GROUP BY ALL
