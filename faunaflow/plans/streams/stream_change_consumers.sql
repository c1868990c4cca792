SELECT consumer, count(change_id) AS rows_seen,
    count(*) FILTER (change_action = 'INSERT') AS insert_rows,
    sum(json_array_length(
        if(change_action = 'INSERT' AND json_valid(json_data), json_data, '[]')
    ))::BIGINT AS record_count,
    max(change_id) AS last_change_id
FROM (VALUES
    ('species', 'generation'), ('types', 'type'), ('moves', 'creature'), ('stats', 'creature'),
    ('creatures', 'creature'), ('creature_moves', 'creature'), ('type_history', 'creature')
) consumers(consumer, resource)
LEFT JOIN staged_changes USING (resource)
GROUP BY consumer
