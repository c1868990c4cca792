SELECT change_id, pos, resource, id, name, species, filename, amnd_user, amnd_date FROM staged
