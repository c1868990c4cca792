SELECT type_name,
    count(*) FILTER (first_generation = 1) AS gen_1,
    count(*) FILTER (first_generation = 2) AS gen_2,
    count(*) FILTER (first_generation = 3) AS gen_3,
    count(*) FILTER (first_generation = 4) AS gen_4,
    count(*) FILTER (first_generation = 5) AS gen_5,
    count(*) FILTER (first_generation = 6) AS gen_6,
    count(*) FILTER (first_generation = 7) AS gen_7,
    count(*) FILTER (first_generation = 8) AS gen_8
FROM (SELECT *, row_number() OVER () AS row_no FROM stored_types)
LEFT JOIN stored_type_history USING (type_id)
GROUP BY row_no, type_name
