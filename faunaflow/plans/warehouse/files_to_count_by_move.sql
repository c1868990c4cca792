WITH names AS (
    SELECT DISTINCT unnest(moves) AS move_name FROM saved WHERE resource = 'creature'
), links AS (
    SELECT id, unnest(moves) AS move_name FROM first_creatures WHERE layer = 'saved'
), counted AS (
    SELECT move_name, nullif(count(DISTINCT id), 0) AS creature_amount
    FROM names LEFT JOIN links USING (move_name)
    WHERE move_name IS NOT NULL
    GROUP BY move_name
)
SELECT *,
    creature_amount - lag(creature_amount) OVER lined_up AS diff_previous,
    creature_amount - lead(creature_amount) OVER lined_up AS diff_next
FROM counted
WINDOW lined_up AS (ORDER BY creature_amount NULLS LAST, move_name)
