WITH homes AS (SELECT list(DISTINCT playlist_source) AS homes FROM tracks GROUP BY id)
SELECT count(*) FILTER (homes = ['playlist_1']) AS only_p1,
    count(*) FILTER (len(homes) = 1 AND homes <> ['playlist_1']) AS only_p2,
    count(*) FILTER (len(homes) > 1) AS in_both
FROM homes
