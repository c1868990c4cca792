WITH totals AS (
    SELECT creature_id,
        max(hp + attack + defense + special_attack + special_defense + speed) AS total_stats
    FROM stored_stats
    GROUP BY creature_id
    HAVING total_stats IS NOT NULL
)
SELECT creature_id, total_stats,
    row_number() OVER (ORDER BY total_stats DESC, creature_id) AS place,
    rank() OVER (ORDER BY total_stats DESC) AS total_rank,
    (rank() OVER (ORDER BY total_stats) - 1) / count(*) OVER () AS share_below,
    min(total_stats) OVER (ORDER BY total_stats RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        - total_stats AS gap_to_higher
FROM totals SEMI JOIN stored_creatures USING (creature_id)
