SELECT type_id, type_name FROM added_types
