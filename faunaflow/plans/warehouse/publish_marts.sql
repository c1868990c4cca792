WITH typed AS (
    SELECT *
    FROM (
        SELECT *, max(first_generation) OVER (PARTITION BY creature_id) AS latest
        FROM stored_type_history
    )
    JOIN stored_types USING (type_id)
)
SELECT 'creature_total_stats_rating' AS view_name, count(*) AS row_count,
    coalesce(sum(hp + attack + defense + special_attack + special_defense + speed), 0)::BIGINT
        AS measure_sum
FROM stored_creatures LEFT JOIN stored_stats USING (creature_id)
UNION ALL
SELECT 'creature_amount_for_each_type', (SELECT count(*) FROM stored_types), count(*)
FROM typed
WHERE first_generation = latest
UNION ALL
SELECT 'creature_amount_by_type_for_each_generation', (SELECT count(*) FROM stored_types), count(*)
FROM typed
WHERE first_generation BETWEEN 1 AND 8
UNION ALL
SELECT 'creature_amount_for_each_move', (SELECT count(*) FROM stored_moves), count(*)
FROM stored_creature_moves JOIN stored_moves USING (move_id)
