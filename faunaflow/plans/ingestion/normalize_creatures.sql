SELECT url, id, name, species, stats, moves,
    list_sort([
        {first_generation: starts[i], types: type_lists[i]}
        FOR i IN generate_series(1, len(starts))
        IF NOT list_contains(starts[i + 1:], starts[i])
    ]) AS types_by_generation
FROM (
    SELECT *, list_prepend(0, [g + 1 FOR g IN past_ends]) AS starts
    FROM complete_documents
    WHERE resource = 'creature'
)
