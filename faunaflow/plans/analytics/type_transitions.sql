WITH held AS (
    SELECT DISTINCT creature_id, type_id, first_generation AS generation,
        dense_rank() OVER (PARTITION BY creature_id ORDER BY first_generation) AS version
    FROM stored_type_history
    WHERE first_generation IS NOT NULL
), labelled AS (
    SELECT *, list_sort(list(type_id) OVER (PARTITION BY creature_id, version)) AS type_set
    FROM held
)
SELECT later.generation, earlier.type_id AS from_type_id, later.type_id AS to_type_id,
    count(DISTINCT creature_id) AS creature_count
FROM labelled earlier JOIN labelled later USING (creature_id)
WHERE later.version = earlier.version + 1 AND later.type_set <> earlier.type_set
GROUP BY ALL
