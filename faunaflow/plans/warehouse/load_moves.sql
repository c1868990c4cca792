SELECT move_id, move_name FROM added_moves
