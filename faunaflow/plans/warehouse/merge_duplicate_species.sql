WITH survivors AS (
    SELECT species_id, min(species_id) OVER (PARTITION BY species_name) AS survivor
    FROM stored_species
    WHERE species_name IS NOT NULL
)
SELECT creature_id, creature_name, coalesce(survivor, species_id) AS species_id,
    count(*) AS source_rows
FROM stored_creatures LEFT JOIN survivors USING (species_id)
GROUP BY 1, 2, 3
