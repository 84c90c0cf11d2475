WITH a AS (SELECT id FROM tracks WHERE playlist_source = 'playlist_1'),
    b AS (SELECT id FROM tracks WHERE playlist_source = 'playlist_2')
SELECT id, 'both' AS membership FROM (FROM a INTERSECT FROM b)
UNION ALL SELECT id, 'only_p1' FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT id, 'only_p2' FROM (FROM b EXCEPT FROM a)
