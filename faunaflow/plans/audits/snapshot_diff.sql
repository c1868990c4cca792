WITH earlier AS (
    SELECT DISTINCT ON (id) *
    FROM saved
    WHERE resource = 'creature' AND id IS NOT NULL
    ORDER BY id, seq
), later AS (
    SELECT DISTINCT ON (id) * FROM landable WHERE resource = 'creature' ORDER BY id, entry_no
)
SELECT coalesce(e.id, l.id) AS id,
    CASE WHEN e.id IS NULL THEN 'added' WHEN l.id IS NULL THEN 'removed' ELSE 'edited' END
        AS change_kind,
    if(e.id = l.id, concat_ws(',',
        if(e.name IS DISTINCT FROM l.name, 'name', NULL),
        if(e.species IS DISTINCT FROM l.species, 'species', NULL),
        if(coalesce(e.stats, []) IS DISTINCT FROM l.stats, 'stats', NULL),
        if(coalesce(e.moves, []) IS DISTINCT FROM l.moves, 'moves', NULL)
    ), NULL) AS changed_fields
FROM earlier e FULL JOIN later l ON e.id = l.id
WHERE changed_fields IS DISTINCT FROM ''
