SELECT entry_no, e.resource, e.url,
    if(d.url IS NULL, 'no_document', fault[1]) AS reason, fault[2] AS field
FROM api_listing e LEFT JOIN judged_documents d ON e.url = d.url AND e.resource = d.resource
WHERE e.resource IN ('creature', 'generation') AND (d.url IS NULL OR fault IS NOT NULL)
