SELECT event_id, team_name,
       ((2000 * count(*) FILTER (is_winner) + count(*)) // (2 * count(*))) / 1000 AS win_rate,
       count(*) AS games
FROM team_games
GROUP BY 1, 2
HAVING games >= 20
