-- A creature leaves at most a fifth of its moves unshared, so any fifth plus one of them holds a
-- shared move. Taking the rarest keeps the join small.
WITH links AS (SELECT DISTINCT move_id, creature_id FROM stored_creature_moves),
sets AS (
    SELECT creature_id, list(move_id ORDER BY knowers, move_id) AS moves
    FROM (SELECT *, count(*) OVER (PARTITION BY move_id) AS knowers FROM links)
    GROUP BY creature_id
    HAVING count(*) >= 5
),
fronts AS (SELECT creature_id, unnest(moves[:len(moves) // 5 + 1]) AS move_id FROM sets),
candidates AS (
    SELECT DISTINCT a.creature_id AS creature_a, b.creature_id AS creature_b
    FROM fronts a JOIN links b ON a.move_id = b.move_id AND a.creature_id < b.creature_id
)
SELECT creature_a, creature_b, len(list_intersect(a.moves, b.moves)) AS shared_moves,
    shared_moves / (len(a.moves) + len(b.moves) - shared_moves) AS jaccard
FROM candidates JOIN sets a ON a.creature_id = creature_a JOIN sets b ON b.creature_id = creature_b
WHERE 9 * shared_moves >= 4 * (len(a.moves) + len(b.moves))
