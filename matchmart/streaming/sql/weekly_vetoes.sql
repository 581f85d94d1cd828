SELECT date_trunc('week', match_date)::DATE AS week_start, map_name,
       count(*) FILTER (action_type = 'ban') AS bans,
       count(*) FILTER (action_type = 'pick') AS picks,
       count(*) FILTER (action_type = 'decider') AS deciders
FROM veto_cells
WHERE COLUMNS('^(match_date|team_1|team_2)$') IS NOT NULL AND map_name <> '0.0'
GROUP BY 1, 2
