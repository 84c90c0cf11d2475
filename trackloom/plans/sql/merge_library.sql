-- uses: merged_tracks
SELECT id, name, artist, ordinal, (ordinal + 9999) // 10000 AS part_no,
    'Master Library 2026-03-01' || if(count(*) OVER () > 10000, ' (Part ' || part_no || ')', '')
        AS part_name,
    ((ordinal - 1) % 10000)::INT AS pos_in_part, pos_in_part // 100 AS batch_no,
    if(starts_with(id, 'music:'), id, 'music:track:' || id) AS uri
FROM merged_tracks
