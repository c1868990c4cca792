SELECT creature_name,
    hp + attack + defense + special_attack + special_defense + speed AS total_stats
FROM stored_creatures LEFT JOIN stored_stats USING (creature_id)
ORDER BY total_stats DESC NULLS FIRST, creature_name NULLS LAST
