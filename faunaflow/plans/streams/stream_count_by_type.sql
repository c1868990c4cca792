WITH newest AS (
    SELECT id, version.types
    FROM (SELECT id, unnest(types_by_generation) AS version FROM latest_creatures)
    QUALIFY version.first_generation = max(version.first_generation) OVER (PARTITION BY id)
)
SELECT type_name, count(DISTINCT id) AS creature_amount
FROM (SELECT id, unnest(types) AS type_name FROM newest)
WHERE type_name IS NOT NULL
GROUP BY type_name
