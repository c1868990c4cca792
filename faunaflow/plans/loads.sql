-- What the loads derive from the saved records and from the staged ones, told apart by layer.
winners AS (
    SELECT DISTINCT ON (layer, resource, id) *
    FROM typed_records
    WHERE id IS NOT NULL
    ORDER BY layer, resource, id, seq
),
first_creatures AS (SELECT * FROM winners WHERE resource = 'creature'),
first_types AS (
    SELECT layer, id AS type_id, name AS type_name FROM winners WHERE resource = 'type'
),
listed_species AS (
    SELECT DISTINCT ON (layer, species) layer, species, id AS birth, change_id AS listed_in
    FROM (
        SELECT layer, id, change_id, seq, unnest(creature_species) AS species
        FROM typed_records
        WHERE resource = 'generation'
    )
    WHERE species IS NOT NULL
    ORDER BY layer, species, seq
),
named_versions AS (
    SELECT layer, id, version.first_generation AS since, unnest(version.types) AS type_name
    FROM (SELECT layer, id, unnest(types_by_generation) AS version FROM first_creatures)
),
-- A warehouse that is built from nothing.
built_history AS (
    SELECT DISTINCT layer, id, type_id, if(since = 0, birth, since) AS generation
    FROM named_versions
    JOIN first_types USING (layer, type_name)
    JOIN first_creatures USING (layer, id)
    JOIN listed_species USING (layer, species)
),
built_overview AS (
    SELECT layer, id AS creature_id, name AS creature_name, species AS species_name,
        birth AS first_generation,
        stats[1] + stats[2] + stats[3] + stats[4] + stats[5] + stats[6] AS total_stats,
        coalesce(len(list_distinct(moves)), 0) AS move_count,
        (SELECT count(*) FROM built_history h WHERE h.layer = c.layer AND h.id = c.id)
            AS history_rows
    FROM first_creatures c JOIN listed_species USING (layer, species)
),
-- The stored warehouse, extended by the staged records.
added_species AS (
    SELECT (SELECT coalesce(max(species_id), 0) FROM stored_species)
            + row_number() OVER (ORDER BY species) AS species_id,
        species AS species_name, birth AS first_generation
    FROM listed_species ANTI JOIN stored_species ON species = species_name
    WHERE layer = 'staged'
),
added_moves AS (
    SELECT (SELECT coalesce(max(move_id), 0) FROM stored_moves)
            + row_number() OVER (ORDER BY move_name) AS move_id,
        move_name
    FROM (SELECT DISTINCT unnest(moves) AS move_name FROM staged WHERE resource = 'creature')
    ANTI JOIN stored_moves USING (move_name)
    WHERE move_name IS NOT NULL
),
added_types AS (
    SELECT type_id, type_name
    FROM first_types ANTI JOIN stored_types USING (type_id)
    WHERE layer = 'staged'
),
added_creatures AS (
    SELECT DISTINCT ON (id)
        id AS creature_id, name AS creature_name, species_id, species_name, first_generation
    FROM first_creatures
    JOIN (FROM stored_species UNION ALL BY NAME FROM added_species) ON species = species_name
    WHERE layer = 'staged' AND id NOT IN (SELECT creature_id FROM stored_creatures)
    ORDER BY id, species_id
),
added_stats AS (
    SELECT id AS creature_id, stats[1] AS hp, stats[2] AS attack, stats[3] AS defense,
        stats[4] AS special_attack, stats[5] AS special_defense, stats[6] AS speed
    FROM first_creatures
    WHERE layer = 'staged' AND id NOT IN (SELECT creature_id FROM stored_stats)
),
added_creature_moves AS (
    SELECT min(move_id) AS move_id, creature_id, move_name
    FROM (
        SELECT id AS creature_id, unnest(moves) AS move_name
        FROM first_creatures
        WHERE layer = 'staged'
        EXCEPT
        SELECT creature_id, move_name FROM stored_creature_moves JOIN stored_moves USING (move_id)
    )
    JOIN (FROM stored_moves UNION ALL BY NAME FROM added_moves) USING (move_name)
    GROUP BY creature_id, move_name
),
added_type_history AS (
    SELECT type_id, creature_id, if(since = 0, first_generation, since) AS first_generation
    FROM named_versions
    JOIN (FROM stored_types UNION ALL BY NAME FROM added_types) USING (type_name)
    JOIN (
        SELECT creature_id, first_generation
        FROM stored_creatures JOIN stored_species USING (species_id)
        UNION
        SELECT creature_id, first_generation FROM added_creatures
    ) ON creature_id = id
    WHERE layer = 'staged'
    EXCEPT
    SELECT type_id, creature_id, first_generation FROM stored_type_history
)
