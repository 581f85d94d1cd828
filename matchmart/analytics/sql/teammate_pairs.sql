SELECT a.player_id AS player_a, b.player_id AS player_b,
       count(DISTINCT match_id) AS matches, count(DISTINCT team_name) AS teams
FROM appearances a JOIN appearances b USING (match_id, team_name)
WHERE a.player_id < b.player_id
GROUP BY 1, 2
