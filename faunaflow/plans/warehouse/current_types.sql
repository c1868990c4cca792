SELECT type_id, creature_id, first_generation
FROM stored_type_history
QUALIFY first_generation = max(first_generation) OVER (PARTITION BY creature_id)
