SELECT match_id, action_idx, action_type, team_id, team_name, map_id, map_name
FROM veto_cells JOIN dim_map USING (map_name) LEFT JOIN dim_team USING (team_name)
WHERE team_name IS NOT NULL OR action_type = 'decider'
