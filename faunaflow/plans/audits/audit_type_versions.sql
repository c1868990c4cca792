WITH births AS (
    SELECT species, min(id) AS birth
    FROM (
        SELECT id, unnest(creature_species) AS species
        FROM complete_documents
        WHERE resource = 'generation'
    )
    GROUP BY species
), ends AS (
    SELECT url, id, birth, past_ends, generate_subscripts(past_ends, 1) AS k
    FROM complete_documents LEFT JOIN births USING (species)
    WHERE resource = 'creature'
)
SELECT url, id, 'unsorted' AS problem FROM ends WHERE past_ends[k + 1] < past_ends[k]
UNION
SELECT url, id, 'repeated' FROM ends WHERE list_position(past_ends, past_ends[k]) < k
UNION
SELECT url, id, 'predates_species' FROM ends WHERE past_ends[k] < birth
