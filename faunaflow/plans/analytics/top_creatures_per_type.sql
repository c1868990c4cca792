WITH current_types AS (
    SELECT DISTINCT creature_id, type_id
    FROM stored_type_history
    QUALIFY first_generation = max(first_generation) OVER (PARTITION BY creature_id)
), totals AS (
    SELECT creature_id,
        max(hp + attack + defense + special_attack + special_defense + speed) AS total_stats
    FROM stored_stats
    GROUP BY creature_id
    HAVING total_stats IS NOT NULL
)
SELECT type_id,
    row_number() OVER (PARTITION BY type_id ORDER BY total_stats DESC, creature_id) AS place,
    creature_id, min(creature_name) AS creature_name, total_stats
FROM current_types JOIN totals USING (creature_id) JOIN stored_creatures USING (creature_id)
GROUP BY type_id, creature_id, total_stats
QUALIFY place <= 10
