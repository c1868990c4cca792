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
), chosen AS (
    SELECT DISTINCT ON (creature_id) *
    FROM stored_creatures
    ORDER BY creature_id, species_id, creature_name NULLS LAST
)
SELECT creature_id, creature_name, species_name, first_generation, total_stats,
    list_sort(list_distinct(ARRAY(
        SELECT type_name FROM current_types JOIN stored_types USING (type_id)
        WHERE creature_id = c.creature_id
    ))) AS type_names,
    list_sort(list_distinct(ARRAY(
        SELECT move_name FROM stored_creature_moves JOIN stored_moves USING (move_id)
        WHERE creature_id = c.creature_id
    ))) AS move_names
FROM chosen c
LEFT JOIN stored_species USING (species_id)
LEFT JOIN totals USING (creature_id)
