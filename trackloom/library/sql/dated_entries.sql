-- The entries that have a valid release year.
SELECT *, TRY_CAST(release_date[1:4] AS INT) AS year, year // 10 * 10 AS decade
FROM tracks
WHERE regexp_matches(release_date, '^[0-9]{4}') AND NOT starts_with(release_date, '0000')
