SELECT resource, pos, name, url
FROM entries
WHERE pos >= source_count // 2 AND pos < source_count // 2 + 1000
