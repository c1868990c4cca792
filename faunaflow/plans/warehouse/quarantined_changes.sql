SELECT change_id, resource, json_data, filename, amnd_user, amnd_date, change_action
FROM staged_changes
WHERE change_action = 'INSERT' AND resource IN ('creature', 'generation', 'type')
    AND json_type(if(json_valid(json_data), json_data, 'null')) <> 'ARRAY'
