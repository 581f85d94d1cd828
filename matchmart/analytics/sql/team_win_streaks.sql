WITH outcomes AS (
    SELECT team_name, match_date, match_id,
           count(*) FILTER (won) > count(*) FILTER (lost) AS victory
    FROM team_maps JOIN match_dates USING (match_id)
    GROUP BY 1, 2, 3
), numbered AS (
    SELECT *, sum(if(victory, 0, 1)) OVER (PARTITION BY team_name ORDER BY match_date, match_id)
               AS run
    FROM outcomes
), runs AS (
    SELECT team_name, run, count(*) AS n, count(*) FILTER (victory) AS wins,
           min(match_date) FILTER (victory) AS began, max(match_date) FILTER (victory) AS ended
    FROM numbered
    GROUP BY 1, 2
)
SELECT team_name, sum(n)::BIGINT AS matches, max(wins) AS longest_streak,
       first(began ORDER BY wins DESC, run) AS streak_start,
       first(ended ORDER BY wins DESC, run) AS streak_end,
       last(wins ORDER BY run) AS current_streak
FROM runs
GROUP BY team_name
