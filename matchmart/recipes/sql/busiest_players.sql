SELECT player_id, count(*) AS n_rows FROM player_rows GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
