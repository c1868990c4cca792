WITH links AS (SELECT DISTINCT move_id, creature_id FROM stored_creature_moves),
sized AS (SELECT *, count(*) OVER (PARTITION BY move_id) AS size FROM links)
SELECT a.move_id AS move_a, b.move_id AS move_b, count(*) AS creature_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.creature_id = b.creature_id AND a.move_id < b.move_id
GROUP BY a.move_id, b.move_id, a.size, b.size
HAVING count(*) >= 5
