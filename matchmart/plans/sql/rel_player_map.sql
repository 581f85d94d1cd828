SELECT match_id, map_id, map_name, player_id, team_id, team_name,
       (SELECT o.team_id FROM dim_team o WHERE o.team_name = opponent_name) AS opponent_team_id,
       opponent_name, kills, assists, deaths, COLUMNS('^(kast|adr|rating)$')::DOUBLE
FROM player_lines JOIN dim_map USING (map_name) JOIN dim_team USING (team_name)
WHERE match_id IN (SELECT match_id FROM typed_picks)
