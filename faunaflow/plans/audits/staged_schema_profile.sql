SELECT resource, e.key AS member_name,
    CASE coalesce(json_type(e.value), 'NULL')
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS kind,
    count(*) AS record_count, min(amnd_date) AS first_seen, max(amnd_date) AS last_seen
FROM (
    SELECT resource, amnd_date,
        unnest(map_entries(if(json_type(j) = 'OBJECT', j, NULL)::MAP(VARCHAR, JSON))) AS e
    FROM staged
)
GROUP BY ALL
