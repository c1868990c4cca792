SELECT creature_id, creature_name, species_id, species_name FROM added_creatures
