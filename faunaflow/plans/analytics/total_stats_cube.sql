WITH current_types AS (
    SELECT DISTINCT creature_id, type_id
    FROM stored_type_history
    QUALIFY first_generation = max(first_generation) OVER (PARTITION BY creature_id)
), totals AS (
    SELECT creature_id,
        max(hp + attack + defense + special_attack + special_defense + speed) AS total_stats
    FROM stored_stats
    GROUP BY creature_id
    HAVING total_stats IS NOT NULL
), debuts AS (
    SELECT creature_id, min(first_generation) AS debut FROM stored_type_history GROUP BY creature_id
), cells AS (
    SELECT DISTINCT creature_id, total_stats,
        unnest([type_id, type_id, NULL, NULL]) AS type_id,
        unnest([debut, NULL, debut, NULL]) AS debut_generation
    FROM current_types JOIN debuts USING (creature_id) JOIN totals USING (creature_id)
)
SELECT type_id, debut_generation, count(*) AS creature_count,
    min(total_stats) AS min_total, max(total_stats) AS max_total,
    avg(total_stats) AS mean_total, median(total_stats) AS median_total
FROM cells
GROUP BY type_id, debut_generation
