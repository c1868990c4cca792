WITH counted AS (
    SELECT move_name, nullif(count(creature_id), 0) AS creature_amount
    FROM stored_moves LEFT JOIN stored_creature_moves USING (move_id)
    GROUP BY move_id, move_name
)
SELECT *,
    creature_amount - lag(creature_amount) OVER lined_up AS diff_previous,
    creature_amount - lead(creature_amount) OVER lined_up AS diff_next
FROM counted
WINDOW lined_up AS (ORDER BY creature_amount NULLS LAST, move_name NULLS LAST)
ORDER BY creature_amount DESC NULLS FIRST,
    diff_previous NULLS LAST, diff_next NULLS LAST, move_name NULLS LAST
