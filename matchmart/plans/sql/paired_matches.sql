-- The picks rows with a match id and both teams.
SELECT * FROM typed_picks WHERE COLUMNS('^(match_id|team_1|team_2)$') IS NOT NULL
