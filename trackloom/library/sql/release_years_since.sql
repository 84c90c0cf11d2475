-- uses: dated_entries
SELECT year, count(DISTINCT id) AS tracks FROM dated_entries WHERE year >= 1990 GROUP BY year
