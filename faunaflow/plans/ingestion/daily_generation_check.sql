WITH verdict AS (
    SELECT unnest(['creature', 'generation', 'type']) AS resource, CASE
        WHEN NOT EXISTS (FROM landed l WHERE l.resource = 'generation') THEN 'missing'
        WHEN (SELECT count(*) FROM saved s WHERE s.resource = 'generation')
            <> (SELECT count(*) FROM api_listing a WHERE a.resource = 'generation') THEN 'changed'
        ELSE 'current'
    END AS generation_status
)
SELECT *, records_before + records_added AS records_after
FROM (
    SELECT *,
        (SELECT count(*) FROM saved WHERE resource = v.resource) AS records_before,
        (
            SELECT count(*) FROM landable_tail
            WHERE resource = v.resource AND generation_status <> 'current'
        ) AS records_added
    FROM verdict v
)
