SELECT move_id, creature_id, move_name FROM added_creature_moves
