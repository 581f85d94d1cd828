SELECT DISTINCT player_id, player_name, country FROM typed_players WHERE player_id IS NOT NULL
