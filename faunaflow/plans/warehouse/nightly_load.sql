SELECT *, rows_before + rows_inserted AS rows_after, 0::BIGINT AS rows_on_rerun
FROM (VALUES
    ('species',
        (SELECT count(*) FROM stored_species), (SELECT count(*) FROM added_species)),
    ('types',
        (SELECT count(*) FROM stored_types), (SELECT count(*) FROM added_types)),
    ('moves',
        (SELECT count(*) FROM stored_moves), (SELECT count(*) FROM added_moves)),
    ('stats',
        (SELECT count(*) FROM stored_stats), (SELECT count(*) FROM added_stats)),
    ('creatures',
        (SELECT count(*) FROM stored_creatures), (SELECT count(*) FROM added_creatures)),
    ('creature_moves',
        (SELECT count(*) FROM stored_creature_moves), (SELECT count(*) FROM added_creature_moves)),
    ('type_history',
        (SELECT count(*) FROM stored_type_history), (SELECT count(*) FROM added_type_history))
) counted(table_name, rows_before, rows_inserted)
