SELECT id AS creature_id, species AS species_name, change_id AS creature_change_id,
    listed_in AS species_change_id,
    CASE
        WHEN species IN (SELECT s.species_name FROM stored_species s) OR listed_in < change_id
            THEN 'ready'
        WHEN listed_in IS NOT NULL THEN 'late'
        ELSE 'waiting'
    END AS state
FROM first_creatures LEFT JOIN listed_species USING (layer, species)
WHERE layer = 'staged'
