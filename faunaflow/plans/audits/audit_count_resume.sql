WITH ids AS (SELECT id FROM saved WHERE resource = 'creature')
SELECT entry_no, pos, url_id AS id, if(is_saved, 'repeated', 'missed') AS problem
FROM (SELECT *, EXISTS (FROM ids WHERE id = url_id) AS is_saved FROM entries)
WHERE resource = 'creature' AND url_id IS NOT NULL
    AND is_saved = (pos >= (SELECT count(*) FROM ids))
