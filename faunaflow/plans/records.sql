-- The JSON of every layer as typed rows. A value of the wrong kind reads as null, and quoted
-- digits count as a number.
landed AS (
    SELECT *, nullif(regexp_extract(file_path, '(^|/)(creature|generation|type)\.json$', 2), '')
        AS resource
    FROM landed_files
),
json_files AS (
    SELECT 'saved' AS layer, resource, file_path AS filename, content AS text FROM landed
    UNION ALL BY NAME
    SELECT 'staged' AS layer, resource, filename, json_data AS text, change_id, amnd_user, amnd_date
    FROM staged_changes
    WHERE change_action = 'INSERT'
),
json_records AS (
    SELECT * EXCLUDE (text, items), unnest(items) AS j, generate_subscripts(items, 1) - 1 AS pos
    FROM (SELECT *, json_extract(if(json_valid(text), text, '[]'), '$[*]') AS items FROM json_files)
),
typed_records AS (
    SELECT *,
        row_number() OVER (PARTITION BY layer, resource ORDER BY change_id, filename, pos) - 1
            AS seq,
        try_cast(trim(regexp_extract(j -> 'id', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS id,
        if(json_type(j, '$.name') = 'VARCHAR', j ->> 'name', NULL) AS name,
        if(json_type(j, '$.species') = 'VARCHAR', j ->> 'species', NULL) AS species,
        if(json_type(j, '$.stats') = 'ARRAY', [
            try_cast(trim(regexp_extract(v, '^(-?\d+|"\d+")$'), '"') AS BIGINT)
            FOR v IN json_extract(j, '$.stats[*]')
        ], NULL) AS stats,
        if(json_type(j, '$.moves') = 'ARRAY', [
            if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(j, '$.moves[*]')
        ], NULL) AS moves,
        [
            if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(j, '$.creature_species[*]')
        ] AS creature_species,
        list_sort([
            {
                first_generation: try_cast(e.key AS BIGINT),
                types: if(json_type(e.value) = 'ARRAY', [
                    if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
                    FOR v IN json_extract(e.value, '$[*]')
                ], NULL)
            }
            FOR e IN map_entries(if(
                json_type(j, '$.types_by_generation') = 'OBJECT',
                json_extract(j, '$.types_by_generation'),
                NULL
            )::MAP(VARCHAR, JSON))
            IF regexp_full_match(e.key, '\d+') AND try_cast(e.key AS BIGINT) IS NOT NULL
        ]) AS types_by_generation
    FROM json_records
    WHERE resource IS NOT NULL
),
saved AS (SELECT * FROM typed_records WHERE layer = 'saved'),
staged AS (SELECT * FROM typed_records WHERE layer = 'staged'),
staged_creatures AS (SELECT * FROM staged WHERE resource = 'creature' AND id IS NOT NULL),
latest_creatures AS (SELECT DISTINCT ON (id) * FROM staged_creatures ORDER BY id, seq DESC),
typed_documents AS (
    SELECT *,
        try_cast(trim(regexp_extract(j -> 'id', '^(-?\d+|"\d+")$'), '"') AS BIGINT) AS id,
        if(json_type(j, '$.name') = 'VARCHAR', j ->> 'name', NULL) AS name,
        if(json_type(j, '$.species.name') = 'VARCHAR', j ->> '$.species.name', NULL) AS species,
        [
            try_cast(trim(regexp_extract(v, '^(-?\d+|"\d+")$'), '"') AS BIGINT)
            FOR v IN json_extract(j, '$.stats[*].base_stat')
        ] AS stats,
        [
            if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
            FOR v IN json_extract(j, '$.moves[*].move.name')
        ] AS moves,
        [
            [
                if(json_type(v) = 'VARCHAR', v ->> '$', NULL)
                FOR v IN json_extract(holder, '$.types[*].type.name')
            ]
            FOR holder IN list_append(json_extract(j, '$.past_types[*]'), j)
        ] AS type_lists,
        [
            if(json_type(v, '$.types') = 'ARRAY', try_cast(
                regexp_extract(v ->> '$.generation.url', '/generation/(\d+)/?$', 1) AS BIGINT
            ), NULL)
            FOR v IN json_extract(j, '$.past_types[*]')
        ] AS past_ends,
        [
            if(json_type(v, '$.name') = 'VARCHAR', v ->> 'name', NULL)
            FOR v IN json_extract(j, '$.creature_species[*]')
        ] AS creature_species
    FROM (SELECT *, if(json_valid(body), body, 'null')::JSON AS j FROM api_documents)
),
judged_documents AS (
    SELECT *, CASE
        WHEN json_type(j) <> 'OBJECT' THEN ['not_json']
        WHEN id IS NULL THEN ['missing_field', 'id']
        WHEN resource = 'generation' THEN CASE
            WHEN json_type(j, '$.creature_species') IS DISTINCT FROM 'ARRAY'
                THEN ['missing_field', 'creature_species']
            WHEN list_count(creature_species) < len(creature_species)
                THEN ['bad_element', 'creature_species']
        END
        WHEN name IS NULL THEN ['missing_field', 'name']
        WHEN json_type(j, '$.types') IS DISTINCT FROM 'ARRAY' THEN ['missing_field', 'types']
        WHEN json_type(j, '$.stats') IS DISTINCT FROM 'ARRAY' THEN ['missing_field', 'stats']
        WHEN json_type(j, '$.moves') IS DISTINCT FROM 'ARRAY' THEN ['missing_field', 'moves']
        WHEN json_type(j, '$.species') IS DISTINCT FROM 'OBJECT' THEN ['missing_field', 'species']
        WHEN json_type(j, '$.past_types') IS DISTINCT FROM 'ARRAY'
            THEN ['missing_field', 'past_types']
        WHEN species IS NULL THEN ['missing_field', 'species.name']
        WHEN list_count(past_ends) < len(past_ends) THEN ['bad_element', 'past_types']
    END AS fault
    FROM (SELECT *, unnest(['creature', 'generation']) AS resource FROM typed_documents)
),
complete_documents AS (
    SELECT * FROM judged_documents WHERE fault IS NULL AND contains(url, '/' || resource || '/')
),
entries AS (
    SELECT *,
        row_number() OVER (PARTITION BY resource ORDER BY entry_no) - 1 AS pos,
        count(*) OVER (PARTITION BY resource) AS source_count,
        if(
            regexp_extract(url, '/([^/]+)/\d+/?$', 1) = resource,
            try_cast(regexp_extract(url, '/(\d+)/?$', 1) AS BIGINT),
            NULL
        ) AS url_id
    FROM api_listing
),
-- The entries that a refresh turns into records, and those among them beyond the saved count.
landable AS (
    SELECT resource, entry_no, pos, url_id, id, if(resource = 'creature', d.name, NULL) AS name,
        species, stats, moves, creature_species
    FROM entries JOIN judged_documents d USING (resource, url)
    WHERE fault IS NULL
    UNION ALL BY NAME
    SELECT resource, entry_no, pos, url_id AS id, name
    FROM entries
    WHERE resource = 'type' AND url_id IS NOT NULL
),
landable_tail AS (
    SELECT * FROM landable l WHERE pos >= (SELECT count(*) FROM saved WHERE resource = l.resource)
)
