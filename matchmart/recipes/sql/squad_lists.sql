SELECT DISTINCT team_name, player_id FROM appearances
