SELECT match_date, least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b,
       count(*) AS n_rows
FROM match_rows
WHERE team_1 <> team_2 AND match_date IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
