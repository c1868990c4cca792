SELECT date_trunc('day', amnd_date - INTERVAL 3 HOUR) + INTERVAL 3 HOUR AS period_start, resource,
    count(*) FILTER (change_action = 'INSERT') AS insert_rows,
    count(*) FILTER (change_action = 'DELETE') AS delete_rows,
    count(*) FILTER (change_action = 'INSERT' AND json_type(j) <> 'ARRAY') AS unreadable_rows,
    sum(if(change_action = 'INSERT', json_array_length(j), 0))::BIGINT AS record_count
FROM (SELECT *, if(json_valid(json_data), json_data, 'null') AS j FROM staged_changes)
GROUP BY period_start, resource
