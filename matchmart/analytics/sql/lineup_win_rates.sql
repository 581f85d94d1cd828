WITH lineups AS (
    SELECT match_id, team_name, string_agg(player_id, ',' ORDER BY player_id) AS lineup
    FROM appearances
    GROUP BY match_id, team_name
    HAVING count(*) = 5
)
SELECT team_name, lineup, count(DISTINCT match_id) AS matches, count(*) AS maps,
       count(*) FILTER (won) AS wins, wins / maps AS win_rate
FROM lineups JOIN team_maps USING (match_id, team_name)
GROUP BY team_name, lineup
