WITH eras AS (
    SELECT DISTINCT first_generation AS generation
    FROM stored_type_history
    WHERE first_generation IS NOT NULL
), in_force AS (
    SELECT generation, creature_id, type_id
    FROM eras JOIN stored_type_history ON first_generation <= generation
    QUALIFY first_generation = max(first_generation) OVER (PARTITION BY generation, creature_id)
), cells AS (
    SELECT DISTINCT type_id, unnest(ARRAY(FROM eras)) AS generation FROM stored_types
)
SELECT type_id, generation, count(DISTINCT creature_id) AS creature_count,
    creature_count - lag(creature_count) OVER (PARTITION BY type_id ORDER BY generation)
        AS net_change
FROM cells LEFT JOIN in_force USING (type_id, generation)
GROUP BY type_id, generation
