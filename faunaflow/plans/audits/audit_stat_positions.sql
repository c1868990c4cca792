WITH per_stat AS (
    SELECT url, id, stats, json_extract(j, '$.stats[*]') AS items,
        unnest(['hp', 'attack', 'defense', 'special-attack', 'special-defense', 'speed'])
            AS stat_name,
        unnest([1, 2, 3, 4, 5, 6]) AS k
    FROM complete_documents
    WHERE resource = 'creature'
)
SELECT url, id, stat_name, stats[k] AS positional_value,
    [
        try_cast(
            trim(regexp_extract(json_extract(v, '$.base_stat'), '^(-?\d+|"\d+")$'), '"') AS BIGINT
        )
        FOR v IN items IF (v ->> '$.stat.name') = stat_name
    ][1] AS named_value
FROM per_stat
WHERE positional_value IS DISTINCT FROM named_value
