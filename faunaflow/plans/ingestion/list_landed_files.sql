SELECT file_path, string_split(file_path, '/')[-1] AS file_name, resource, landed_at,
    coalesce(strlen(content), 0) AS size_bytes,
    resource IS NOT NULL
        AND row_number() OVER (PARTITION BY resource ORDER BY landed_at DESC, file_path DESC) = 1
        AS is_latest
FROM landed
