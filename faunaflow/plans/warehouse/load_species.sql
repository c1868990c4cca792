SELECT species_id, species_name, first_generation FROM added_species
