SELECT date_trunc('month', added_at)::DATE AS month, count(*) AS entries,
    count(DISTINCT (playlist_source, id)) AS unique_placements,
    entries - unique_placements AS repeats, entries / unique_placements AS duplication_ratio
FROM tracks
WHERE added_at IS NOT NULL
GROUP BY month
