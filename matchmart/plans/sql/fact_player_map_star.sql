SELECT match_id, map_id, map_name, p.event_id, strftime(match_date, '%Y%m%d')::INTEGER AS date_sk,
       player_id, team_id, team_name, kills, assists, deaths,
       COLUMNS('^(kast|adr|rating)$')::DOUBLE,
       kills - deaths AS kdiff,
       kills / nullif(deaths, 0) AS kd_ratio
FROM player_lines
JOIN paired_matches p USING (match_id)
JOIN dim_map USING (map_name)
JOIN dim_team USING (team_name)
WHERE match_date IS NOT NULL
