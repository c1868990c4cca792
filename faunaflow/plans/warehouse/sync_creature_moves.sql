WITH wanted AS (
    SELECT id AS creature_id, unnest(moves) AS move_name FROM latest_creatures
), held AS (
    SELECT creature_id, move_name
    FROM stored_creature_moves JOIN stored_moves USING (move_id)
    WHERE creature_id IN (SELECT id FROM latest_creatures)
)
SELECT *, 'added' AS change_kind FROM (FROM wanted EXCEPT FROM held) WHERE move_name IS NOT NULL
UNION ALL
SELECT *, 'removed' FROM (FROM held EXCEPT FROM wanted) WHERE move_name IS NOT NULL
