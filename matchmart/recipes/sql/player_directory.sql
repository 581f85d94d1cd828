SELECT player_id, ifnull(nullif(trim(COLUMNS('^(player_name|country)$'), ' '), ''), 'Unknown'),
       count(*) AS n_rows
FROM player_rows
GROUP BY ALL
