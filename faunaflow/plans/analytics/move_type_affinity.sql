WITH current_types AS (
    SELECT DISTINCT creature_id, type_id
    FROM stored_type_history
    QUALIFY first_generation = max(first_generation) OVER (PARTITION BY creature_id)
), facts AS (
    SELECT DISTINCT creature_id, move_id, type_id
    FROM stored_creature_moves JOIN current_types USING (creature_id)
), per_type AS (
    SELECT type_id, count(DISTINCT creature_id) AS holders FROM facts GROUP BY type_id
), per_move AS (
    SELECT move_id,
        count(DISTINCT creature_id) / (SELECT count(DISTINCT creature_id) FROM facts) AS overall
    FROM facts
    GROUP BY move_id
)
SELECT move_id, type_id, count(*) AS creature_count, count(*) / holders AS share_of_type,
    count(*) / holders / overall AS lift
FROM facts JOIN per_type USING (type_id) JOIN per_move USING (move_id)
GROUP BY move_id, type_id, holders, overall
HAVING count(*) >= 5
