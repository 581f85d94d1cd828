SELECT DISTINCT player_id, ifnull(nullif(trim(player_name, ' '), ''), 'Unknown') AS player_name,
       country
FROM player_lines
WHERE team_name IS NOT NULL AND match_id IN (SELECT match_id FROM paired_matches)
