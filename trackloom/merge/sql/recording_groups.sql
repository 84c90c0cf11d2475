WITH RECURSIVE coded AS (
    SELECT DISTINCT id, isrc FROM tracks WHERE isrc <> ''
), links AS (
    SELECT a.id AS here, b.id AS there FROM coded a JOIN coded b USING (isrc) WHERE a.id <> b.id
), reachable AS (
    SELECT here AS id, there AS reached FROM links
    UNION SELECT id, there FROM reachable JOIN links ON here = reached
), grouped AS (
    SELECT id, min(reached) AS group_id FROM reachable GROUP BY id
), sizes AS (
    SELECT group_id, count(DISTINCT id) AS group_size, count(DISTINCT isrc) AS isrc_count
    FROM coded JOIN grouped USING (id)
    GROUP BY group_id
)
SELECT * FROM grouped JOIN sizes USING (group_id)
