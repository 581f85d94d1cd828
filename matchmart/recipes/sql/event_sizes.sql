SELECT event_id, count(*) AS n_rows FROM player_rows GROUP BY event_id
