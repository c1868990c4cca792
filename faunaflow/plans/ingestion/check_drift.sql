WITH resources AS (
    SELECT resource FROM api_listing UNION SELECT unnest(['creature', 'generation', 'type'])
), counted AS (
    SELECT resource,
        (
            SELECT sum(json_array_length(if(json_valid(content), content, '[]')))::BIGINT
            FROM landed_files
            WHERE string_split(file_path, '/')[-1] = r.resource || '.json'
        ) AS stored_count,
        (SELECT count(*) FROM api_listing WHERE resource = r.resource) AS source_count
    FROM resources r
)
SELECT *,
    CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN stored_count <> source_count THEN 'changed'
        ELSE 'current'
    END AS status,
    stored_count IS DISTINCT FROM source_count AS needs_load
FROM counted
