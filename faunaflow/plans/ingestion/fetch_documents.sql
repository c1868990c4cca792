SELECT resource, pos, e.url,
    CASE WHEN d.url IS NULL THEN 'missing' WHEN json_valid(body) THEN 'ok' ELSE 'invalid' END
        AS status,
    body
FROM entries e LEFT JOIN api_documents d ON e.url = d.url
WHERE resource IN ('creature', 'generation')
