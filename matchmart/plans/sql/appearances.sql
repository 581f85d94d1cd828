-- The distinct combinations of player, match and team.
SELECT DISTINCT player_id, match_id, team_name
FROM typed_players
WHERE COLUMNS('^(player_id|match_id|team_name)$') IS NOT NULL
