WITH per_key(table_name, copies, forms) AS (
    SELECT 'stored_species', count(*), count(DISTINCT json_array(first_generation))
    FROM stored_species GROUP BY species_name
    UNION ALL
    SELECT 'stored_moves', count(*), 1
    FROM stored_moves GROUP BY move_name
    UNION ALL
    SELECT 'stored_types', count(*), count(DISTINCT json_array(type_name))
    FROM stored_types GROUP BY type_id
    UNION ALL
    SELECT 'stored_creatures', count(*), count(DISTINCT json_array(creature_name, species_id))
    FROM stored_creatures GROUP BY creature_id
    UNION ALL
    SELECT 'stored_stats', count(*),
        count(DISTINCT json_array(hp, attack, defense, special_attack, special_defense, speed))
    FROM stored_stats GROUP BY creature_id
    UNION ALL
    SELECT 'stored_type_history', count(*), 1
    FROM stored_type_history GROUP BY type_id, creature_id, first_generation
    UNION ALL
    SELECT 'stored_creature_moves', count(*), 1
    FROM stored_creature_moves GROUP BY move_id, creature_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS key_count,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (forms > 1) AS conflicting_keys,
    coalesce(max(copies), 0) AS max_rows_per_key
FROM unnest([
    'stored_species', 'stored_moves', 'stored_types', 'stored_creatures', 'stored_stats',
    'stored_type_history', 'stored_creature_moves'
]) names(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
