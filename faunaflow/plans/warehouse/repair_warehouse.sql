WITH species AS (
    SELECT species_id,
        if(species_name IS NULL, species_id, min(species_id) OVER (PARTITION BY species_name)) AS kept
    FROM stored_species
),
moves AS (
    SELECT move_id, if(move_name IS NULL, move_id, min(move_id) OVER (PARTITION BY move_name)) AS kept
    FROM stored_moves
),
known AS (
    SELECT creature_id, creature_name, kept AS species_id
    FROM stored_creatures JOIN species USING (species_id)
),
stats AS (
    SELECT creature_id, [hp, attack, defense, special_attack, special_defense, speed] AS six
    FROM stored_stats SEMI JOIN known USING (creature_id)
),
history AS (
    FROM stored_type_history SEMI JOIN known USING (creature_id) SEMI JOIN stored_types USING (type_id)
),
links AS (
    SELECT creature_id, kept
    FROM stored_creature_moves JOIN moves USING (move_id) SEMI JOIN known USING (creature_id)
),
all_rows AS (
    SELECT creature_id, count(*) AS stored
    FROM (
        FROM stored_creatures UNION ALL BY NAME FROM stored_stats
        UNION ALL BY NAME FROM stored_type_history UNION ALL BY NAME FROM stored_creature_moves
    )
    GROUP BY creature_id
),
described AS (
    SELECT *,
        (SELECT count(DISTINCT kept) FROM links WHERE creature_id = a.creature_id) AS link_rows,
        (SELECT count(DISTINCT h) FROM history h WHERE creature_id = a.creature_id) AS history_rows,
        (
            SELECT count(*)
            FROM (
                FROM known UNION ALL BY NAME FROM stats
                UNION ALL BY NAME FROM history UNION ALL BY NAME FROM links
            )
            WHERE creature_id = a.creature_id
        ) AS with_parents
    FROM all_rows a
    LEFT JOIN (
        SELECT DISTINCT ON (creature_id) * FROM known ORDER BY creature_id, creature_name, species_id
    ) USING (creature_id)
    LEFT JOIN (
        SELECT DISTINCT ON (creature_id) * FROM stats ORDER BY creature_id, list_count(six) DESC, six
    ) USING (creature_id)
)
SELECT creature_id, creature_name, species_id,
    if(list_count(six) = 6, list_sum(six), NULL)::BIGINT AS total_stats,
    link_rows, history_rows,
    stored - with_parents AS orphan_rows,
    with_parents - link_rows - history_rows - (species_id IS NOT NULL)::INT - (six IS NOT NULL)::INT
        AS duplicate_rows
FROM described
