SELECT entry_no, url_id AS id, name FROM entries WHERE resource = 'type' AND url_id IS NOT NULL
