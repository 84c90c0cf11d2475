SELECT (row_number() OVER (ORDER BY count(DISTINCT id) DESC, isrc))::INT AS ordinal,
    isrc, count(DISTINCT id) AS id_count,
    coalesce(string_agg(DISTINCT name, ' | ' ORDER BY name), '') AS track_names,
    coalesce(string_agg(DISTINCT album, ' | ' ORDER BY album), '') AS albums
FROM tracks
WHERE isrc IS NOT NULL
GROUP BY isrc
HAVING id_count > 1
QUALIFY ordinal <= 20
