SELECT creature_id, hp, attack, defense, special_attack, special_defense, speed FROM added_stats
