SELECT id AS creature_id, 'species' AS lookup, species AS missing_name
FROM first_creatures
ANTI JOIN (FROM stored_species UNION ALL BY NAME FROM added_species) ON species = species_name
WHERE layer = 'staged' AND species IS NOT NULL
    AND id NOT IN (SELECT creature_id FROM stored_creatures)
UNION
SELECT id, 'type', type_name
FROM named_versions
ANTI JOIN (FROM stored_types UNION ALL BY NAME FROM added_types) USING (type_name)
WHERE layer = 'staged' AND type_name IS NOT NULL
