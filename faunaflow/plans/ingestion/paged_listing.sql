SELECT resource, pos, name, url, source_count
FROM entries
WHERE resource IN ('creature', 'generation', 'type')
