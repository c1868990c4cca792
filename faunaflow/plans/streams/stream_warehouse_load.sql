SELECT * EXCLUDE (layer) FROM built_overview WHERE layer = 'staged'
