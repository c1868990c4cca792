SELECT move_name, count(DISTINCT id) AS creature_amount,
    min(amnd_date) AS first_seen, max(amnd_date) AS last_seen
FROM (SELECT id, amnd_date, unnest(moves) AS move_name FROM staged_creatures)
WHERE move_name IS NOT NULL
GROUP BY move_name
