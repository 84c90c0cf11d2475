-- uses: top_artists_by_popularity
SELECT * EXCLUDE (ordinal) FROM top_artists_by_popularity
