WITH flagged AS (
    SELECT *,
        amnd_date > INTERVAL 30 MINUTE
            + lag(amnd_date) OVER (PARTITION BY amnd_user ORDER BY amnd_date) AS after_pause
    FROM staged_changes
    WHERE change_action = 'INSERT'
)
SELECT amnd_user, min(amnd_date) AS first_at, max(amnd_date) AS last_at, count(*) AS row_count,
    count(DISTINCT resource) AS resource_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY amnd_user ORDER BY amnd_date) AS run
    FROM flagged
)
GROUP BY amnd_user, run
