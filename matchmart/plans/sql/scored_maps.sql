-- The distinct played maps with two different teams and both scores.
SELECT DISTINCT match_id, map_name, team_1, team_2, result_1, result_2
FROM typed_results
WHERE team_1 <> team_2 AND COLUMNS('^(match_id|map_name|result_.)$') IS NOT NULL
