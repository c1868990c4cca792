WITH appended AS (
    SELECT resource, pos, id, name, species, stats, moves, creature_species,
        [
            {first_generation: starts[i], types: type_lists[i]}
            FOR i IN generate_series(1, len(starts))
            IF NOT list_contains(starts[i + 1:], starts[i])
        ] AS types_by_generation
    FROM landable_tail
    LEFT JOIN (
        SELECT entry_no, type_lists, list_prepend(0, [g + 1 FOR g IN past_ends]) AS starts
        FROM api_listing JOIN judged_documents USING (resource, url)
    ) USING (entry_no)
),
snapshots AS (
    SELECT * REPLACE (seq + 1e12 AS seq) FROM saved
    UNION ALL BY NAME
    SELECT *, pos + 2e12 AS seq FROM appended
),
feed AS (
    FROM staged
    UNION ALL BY NAME
    SELECT * REPLACE ('staged' AS layer)
    FROM snapshots
    WHERE NOT EXISTS (FROM landed WHERE resource = 'generation')
        OR (SELECT count(*) FROM saved WHERE resource = 'generation')
            <> (SELECT count(*) FROM api_listing WHERE resource = 'generation')
)
FROM (
WITH typed_records AS (FROM feed),
staged AS (FROM feed),
-- include loads.sql
, moments AS (SELECT unnest([false, true]) AS after),
types AS (FROM stored_types, moments UNION ALL BY NAME SELECT *, true AS after FROM added_types),
moves AS (FROM stored_moves, moments UNION ALL BY NAME SELECT *, true AS after FROM added_moves),
stats AS (FROM stored_stats, moments UNION ALL BY NAME SELECT *, true AS after FROM added_stats),
creatures AS (
    FROM stored_creatures, moments UNION ALL BY NAME SELECT *, true AS after FROM added_creatures
),
links AS (
    FROM stored_creature_moves, moments
    UNION ALL BY NAME
    SELECT *, true AS after FROM added_creature_moves
),
history AS (
    SELECT *, max(first_generation) OVER (PARTITION BY after, creature_id) AS latest
    FROM (
        FROM stored_type_history, moments
        UNION ALL BY NAME
        SELECT *, true AS after FROM added_type_history
    )
),
per_type AS (
    FROM types LEFT JOIN (
        SELECT after, type_id, count_if(first_generation = latest) AS holders,
            count_if(first_generation BETWEEN 1 AND 8) AS starts
        FROM history
        GROUP BY ALL
    ) USING (after, type_id)
),
views(view_name, after, item_name, measure) AS (
    SELECT 'creature_amount_for_each_type', after, type_name, holders FROM per_type
    UNION ALL
    SELECT 'creature_amount_by_type_for_each_generation', after, type_name, starts FROM per_type
    UNION ALL
    SELECT 'creature_amount_for_each_move', after, move_name, n
    FROM moves
    LEFT JOIN (SELECT after, move_id, count(*) AS n FROM links GROUP BY ALL) USING (after, move_id)
    UNION ALL
    SELECT 'creature_total_stats_rating', after, creature_name,
        hp + attack + defense + special_attack + special_defense + speed
    FROM creatures LEFT JOIN stats USING (after, creature_id)
)
SELECT view_name, item_name,
    count(*) FILTER (NOT after) AS rows_before,
    count(*) FILTER (after) AS rows_after,
    coalesce(sum(measure) FILTER (NOT after), 0)::BIGINT AS measure_before,
    coalesce(sum(measure) FILTER (after), 0)::BIGINT AS measure_after
FROM views
GROUP BY view_name, item_name
HAVING rows_before <> rows_after OR measure_before <> measure_after
)
