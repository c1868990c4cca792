SELECT row_number() OVER (ORDER BY total_stats DESC, creature_id) AS place, *
FROM (
    SELECT id AS creature_id, name AS creature_name,
        stats[1] + stats[2] + stats[3] + stats[4] + stats[5] + stats[6] AS total_stats
    FROM latest_creatures
)
WHERE total_stats IS NOT NULL
ORDER BY place
LIMIT 100
