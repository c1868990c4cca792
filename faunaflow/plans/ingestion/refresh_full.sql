SELECT resource, row_number() OVER (PARTITION BY resource ORDER BY entry_no) - 1 AS pos, id, name,
    len(if(resource = 'creature', moves, creature_species)) AS item_count
FROM landable
