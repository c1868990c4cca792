WITH RECURSIVE links AS (SELECT DISTINCT move_id, creature_id FROM stored_creature_moves),
needed AS (SELECT greatest(10, count(DISTINCT creature_id) / 200) FROM links),
holdings(ids, creature_id) AS (
    SELECT [move_id], creature_id
    FROM links
    QUALIFY count(*) OVER (PARTITION BY move_id) >= (FROM needed)
    UNION ALL
    SELECT list_append(ids, move_id), creature_id
    FROM holdings JOIN links USING (creature_id)
    WHERE move_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, move_id) >= (FROM needed)
)
SELECT array_to_string(ids, '+') AS move_ids, len(ids) AS set_size, count(*) AS creature_count
FROM holdings
GROUP BY ids
