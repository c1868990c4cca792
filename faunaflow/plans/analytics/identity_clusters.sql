WITH RECURSIVE spokes AS (
    SELECT creature_id, min(creature_id) OVER (PARTITION BY creature_name) AS hub
    FROM stored_creatures
    WHERE creature_name IS NOT NULL
), edges(here, there) AS (
    SELECT creature_id, hub FROM spokes UNION SELECT hub, creature_id FROM spokes
), reached(origin, creature_id) AS (
    SELECT hub, hub FROM spokes
    UNION
    SELECT origin, there FROM reached JOIN edges ON creature_id = here WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (
    SELECT creature_id, coalesce(min(origin), creature_id) AS cluster_id
    FROM stored_creatures LEFT JOIN reached USING (creature_id)
    GROUP BY creature_id
)
