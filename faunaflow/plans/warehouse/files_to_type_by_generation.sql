SELECT type_id, type_name,
    count(*) FILTER (generation = 1) AS gen_1,
    count(*) FILTER (generation = 2) AS gen_2,
    count(*) FILTER (generation = 3) AS gen_3,
    count(*) FILTER (generation = 4) AS gen_4,
    count(*) FILTER (generation = 5) AS gen_5,
    count(*) FILTER (generation = 6) AS gen_6,
    count(*) FILTER (generation = 7) AS gen_7,
    count(*) FILTER (generation = 8) AS gen_8
FROM first_types LEFT JOIN built_history USING (layer, type_id)
WHERE layer = 'saved'
GROUP BY type_id, type_name
