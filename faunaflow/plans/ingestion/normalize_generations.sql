SELECT url, id, creature_species FROM complete_documents WHERE resource = 'generation'
