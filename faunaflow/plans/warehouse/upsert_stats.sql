SELECT id AS creature_id, stats[1] AS hp, stats[2] AS attack, stats[3] AS defense,
    stats[4] AS special_attack, stats[5] AS special_defense, stats[6] AS speed,
    if(id IN (SELECT creature_id FROM stored_stats), 'replaced', 'inserted') AS outcome
FROM latest_creatures
UNION ALL BY NAME
SELECT *, 'kept' AS outcome
FROM stored_stats
WHERE creature_id NOT IN (SELECT id FROM latest_creatures)
