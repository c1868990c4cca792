WITH survivors AS (
    SELECT move_id, min(move_id) OVER (PARTITION BY move_name) AS survivor
    FROM stored_moves
    WHERE move_name IS NOT NULL
)
SELECT coalesce(survivor, move_id) AS move_id, creature_id, count(*) AS source_rows
FROM stored_creature_moves LEFT JOIN survivors USING (move_id)
GROUP BY 1, 2
