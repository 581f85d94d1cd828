SELECT 'top_teams' AS tile, team_name AS name, '' AS detail, win_rate AS measure, games AS volume
FROM top_teams
UNION ALL SELECT 'top_players', player_name, '', avg_rating, maps_played FROM top_players
UNION ALL SELECT 'top_maps', map_name, '', NULL, maps_played FROM top_maps
UNION ALL SELECT 'monthly_win_rate', team_name, year_month, win_rate, games FROM monthly_win_rate
UNION ALL SELECT 'team_map_win_rate', team_name, map_name, win_rate, games FROM team_map_win_rate
