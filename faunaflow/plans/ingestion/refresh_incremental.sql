SELECT resource, row_number() OVER (PARTITION BY resource ORDER BY origin DESC, seq) - 1 AS pos,
    id, if(resource = 'generation', NULL, name) AS name, origin
FROM (
    SELECT resource, seq, id, name, 'saved' AS origin FROM saved
    UNION ALL
    SELECT resource, pos, id, name, 'new' FROM landable_tail
)
