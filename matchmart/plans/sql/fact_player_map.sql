SELECT match_id, map_id, map_name, player_id, player_name, country, team_id, team_name,
       trim(opponent, ' ') AS opponent_name,
       kills, assists, deaths, COLUMNS('^(kast|adr|rating)$')::DOUBLE
FROM player_lines JOIN dim_map USING (map_name) JOIN dim_team USING (team_name)
WHERE match_id IN (SELECT match_id FROM paired_matches)
