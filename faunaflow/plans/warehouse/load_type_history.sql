SELECT type_id, creature_id, first_generation FROM added_type_history
