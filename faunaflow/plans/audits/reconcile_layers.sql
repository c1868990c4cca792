SELECT is_listed, is_landed, is_staged, is_stored,
    count(*) AS id_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT id, bool_or(place = 1) AS is_listed, bool_or(place = 2) AS is_landed,
        bool_or(place = 3) AS is_staged, bool_or(place = 4) AS is_stored
    FROM (
        SELECT url_id AS id, 1 AS place FROM entries WHERE resource = 'creature'
        UNION SELECT id, 2 FROM saved WHERE resource = 'creature'
        UNION SELECT id, 3 FROM staged_creatures
        UNION SELECT creature_id, 4 FROM stored_creatures
    )
    WHERE id IS NOT NULL
    GROUP BY id
)
GROUP BY ALL
