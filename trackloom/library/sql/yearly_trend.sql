-- uses: dated_entries
SELECT year, count(*) AS tracks, avg(popularity) AS avg_pop, avg(duration_ms) / 60000 AS avg_minutes
FROM dated_entries
GROUP BY year
