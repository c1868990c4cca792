WITH known AS (SELECT id FROM saved WHERE resource = 'creature' AND id IS NOT NULL)
SELECT DISTINCT ON (id) id, name, species, entry_no
FROM landable
WHERE resource = 'creature'
    AND id NOT IN (FROM known)
    AND (url_id IS NULL OR url_id NOT IN (FROM known))
ORDER BY id, entry_no
