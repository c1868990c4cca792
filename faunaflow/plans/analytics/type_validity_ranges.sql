WITH held AS (
    SELECT DISTINCT creature_id, type_id, first_generation AS generation,
        dense_rank() OVER (PARTITION BY creature_id ORDER BY first_generation) AS version
    FROM stored_type_history
    WHERE first_generation IS NOT NULL
), runs AS (
    SELECT creature_id, type_id, min(generation) AS first_generation, max(version) + 1 AS version
    FROM (
        SELECT *,
            version - row_number() OVER (PARTITION BY creature_id, type_id ORDER BY version) AS run
        FROM held
    )
    GROUP BY creature_id, type_id, run
)
SELECT creature_id, type_id, first_generation, generation - 1 AS last_generation
FROM runs
LEFT JOIN (SELECT DISTINCT creature_id, version, generation FROM held) USING (creature_id, version)
