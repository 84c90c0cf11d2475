SELECT row_number() OVER (ORDER BY count(*) DESC, id, name, artist) AS ordinal,
    id, name, artist, count(*) AS weight, 'https://music.example/track/' || id AS url
FROM tracks
GROUP BY id, name, artist
HAVING count(*) > 1
