WITH current_types AS (
    SELECT DISTINCT creature_id, type_id
    FROM stored_type_history
    QUALIFY first_generation = max(first_generation) OVER (PARTITION BY creature_id)
)
SELECT type_ids, count(*) AS creature_count, count(*) / sum(count(*)) OVER () AS share
FROM (
    SELECT string_agg(type_id, '+' ORDER BY type_id) AS type_ids
    FROM current_types
    GROUP BY creature_id
)
GROUP BY type_ids
