SELECT change_id, pos AS record_pos, move_pos, id AS creature_id, move_id
FROM (
    SELECT change_id, pos, id, unnest(moves) AS move_name,
        generate_subscripts(moves, 1) - 1 AS move_pos
    FROM staged
    WHERE resource = 'creature'
)
JOIN stored_moves USING (move_name)
