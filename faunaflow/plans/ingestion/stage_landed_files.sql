SELECT file_path, resource,
    CASE
        WHEN resource IS NULL THEN 'ignored'
        WHEN json_valid(content) THEN 'staged'
        ELSE 'rejected'
    END AS outcome,
    json_array_length(if(outcome = 'staged', content, NULL))::BIGINT AS record_count
FROM landed
