-- uses: duplicated_tracks
SELECT * REPLACE (ordinal::INT AS ordinal) FROM duplicated_tracks WHERE ordinal <= 30
