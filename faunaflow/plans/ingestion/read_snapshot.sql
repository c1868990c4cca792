SELECT filename AS file_path, pos, id, name, species, stats, moves, types_by_generation
FROM saved
WHERE resource = 'creature'
