SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'stored_creatures', 'species_id', species_id
    FROM stored_creatures ANTI JOIN stored_species USING (species_id)
    UNION ALL
    SELECT 'stored_stats', 'creature_id', creature_id
    FROM stored_stats ANTI JOIN stored_creatures USING (creature_id)
    UNION ALL
    SELECT 'stored_type_history', 'type_id', type_id
    FROM stored_type_history ANTI JOIN stored_types USING (type_id)
    UNION ALL
    SELECT 'stored_type_history', 'creature_id', creature_id
    FROM stored_type_history ANTI JOIN stored_creatures USING (creature_id)
    UNION ALL
    SELECT 'stored_creature_moves', 'move_id', move_id
    FROM stored_creature_moves ANTI JOIN stored_moves USING (move_id)
    UNION ALL
    SELECT 'stored_creature_moves', 'creature_id', creature_id
    FROM stored_creature_moves ANTI JOIN stored_creatures USING (creature_id)
) orphans(table_name, column_name, missing_id)
GROUP BY ALL
