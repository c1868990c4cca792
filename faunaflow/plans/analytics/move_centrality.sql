WITH RECURSIVE links AS (SELECT DISTINCT move_id, creature_id FROM stored_creature_moves),
arcs AS (
    SELECT *, count(*) OVER (PARTITION BY is_move, node) AS degree
    FROM (
        SELECT true AS is_move, move_id AS node, creature_id AS neighbour FROM links
        UNION ALL
        SELECT false, creature_id, move_id FROM links
    )
),
nodes AS (SELECT DISTINCT is_move, node, degree FROM arcs),
scores(step, is_move, node, score) AS (
    SELECT 0, is_move, node, 1 / (SELECT count(*) FROM nodes) FROM nodes
    UNION ALL
    SELECT step + 1, NOT is_move, neighbour,
        0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (is_move, node)
    WHERE step < 10
    GROUP BY step, is_move, neighbour
)
SELECT node AS move_id, degree AS creature_count, score
FROM scores JOIN nodes USING (is_move, node)
WHERE step = 10 AND is_move
