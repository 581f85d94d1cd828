SELECT map_wins, count(*) AS n_rows
FROM (SELECT unnest([map_wins_1, map_wins_2]) AS map_wins FROM played_maps)
WHERE map_wins > 3
GROUP BY map_wins
