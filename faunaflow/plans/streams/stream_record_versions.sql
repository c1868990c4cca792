WITH observed AS (
    SELECT id, amnd_date, seq, name, species, coalesce(stats, []) AS stats FROM staged_creatures
), flagged AS (
    SELECT *,
        to_json((name, species, stats)) IS DISTINCT FROM lag(to_json((name, species, stats)))
            OVER (PARTITION BY id ORDER BY amnd_date, seq) AS differs
    FROM observed
), numbered AS (
    SELECT *, count(*) FILTER (differs) OVER (PARTITION BY id ORDER BY amnd_date, seq) AS version_no
    FROM flagged
)
SELECT id AS creature_id, version_no, name AS creature_name, species AS species_name, stats,
    min(amnd_date) AS valid_from,
    lead(min(amnd_date)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS record_count
FROM numbered
GROUP BY id, version_no, name, species, stats
