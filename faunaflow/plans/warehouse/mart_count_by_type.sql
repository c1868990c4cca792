WITH kept AS (
    SELECT type_id
    FROM stored_type_history h
    WHERE first_generation = (
        SELECT max(first_generation) FROM stored_type_history WHERE creature_id = h.creature_id
    )
), counted AS (
    SELECT type_name, (SELECT count(*) FROM kept WHERE type_id = t.type_id) AS creature_amount
    FROM stored_types t
)
SELECT *,
    creature_amount - lag(creature_amount) OVER lined_up AS diff_previous,
    creature_amount - lead(creature_amount) OVER lined_up AS diff_next
FROM counted
WINDOW lined_up AS (ORDER BY creature_amount, type_name NULLS LAST)
ORDER BY creature_amount DESC, diff_previous NULLS LAST, diff_next NULLS LAST, type_name NULLS LAST
