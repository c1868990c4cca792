WITH points AS (
    SELECT DISTINCT *, hp + attack + defense + special_attack + special_defense + speed AS total
    FROM stored_stats
    WHERE total IS NOT NULL
)
SELECT * EXCLUDE (total)
FROM points p
ANTI JOIN points q ON q.total > p.total
    AND q.hp >= p.hp AND q.attack >= p.attack AND q.defense >= p.defense AND q.speed >= p.speed
    AND q.special_attack >= p.special_attack AND q.special_defense >= p.special_defense
