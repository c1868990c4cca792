WITH kept AS (
    SELECT type_id, id
    FROM built_history
    WHERE layer = 'saved'
    QUALIFY generation = max(generation) OVER (PARTITION BY id)
), counted AS (
    SELECT type_id, type_name, count(id) AS creature_amount
    FROM first_types LEFT JOIN kept USING (type_id)
    WHERE layer = 'saved'
    GROUP BY type_id, type_name
)
SELECT *,
    creature_amount - lag(creature_amount) OVER lined_up AS diff_previous,
    creature_amount - lead(creature_amount) OVER lined_up AS diff_next
FROM counted
WINDOW lined_up AS (ORDER BY creature_amount, type_name NULLS LAST, type_id)
