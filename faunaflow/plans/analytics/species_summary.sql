WITH totals AS (
    SELECT creature_id,
        max(hp + attack + defense + special_attack + special_defense + speed) AS total_stats
    FROM stored_stats
    GROUP BY creature_id
    HAVING total_stats IS NOT NULL
), members AS (
    SELECT DISTINCT species_id, creature_id FROM stored_creatures
), sizes AS (
    SELECT species_id, count(*) AS size FROM members GROUP BY species_id
), best AS (
    SELECT DISTINCT ON (species_id) species_id, creature_id, total_stats
    FROM members JOIN totals USING (creature_id)
    ORDER BY species_id, total_stats DESC, creature_id
), known AS (
    SELECT species_id, move_id, count(DISTINCT creature_id) AS knowers
    FROM members JOIN stored_creature_moves USING (creature_id)
    GROUP BY species_id, move_id
)
SELECT species_id, species_name, coalesce(size, 0) AS creature_count,
    creature_id AS best_creature_id, total_stats AS best_total,
    count(move_id) AS move_count, count(*) FILTER (knowers = size) AS common_move_count
FROM stored_species
LEFT JOIN sizes USING (species_id)
LEFT JOIN best USING (species_id)
LEFT JOIN known USING (species_id)
GROUP BY ALL
