SELECT id AS creature_id, name AS creature_name,
    stats[1] + stats[2] + stats[3] + stats[4] + stats[5] + stats[6] AS total_stats
FROM (SELECT DISTINCT ON (id) * FROM landable WHERE resource = 'creature' ORDER BY id, entry_no)
WHERE species IN (SELECT unnest(creature_species) FROM landable WHERE resource = 'generation')
ORDER BY total_stats DESC NULLS FIRST, creature_name
