SELECT team_1, if(map_winner IN (team_1, team_2), (map_winner = team_1) IS TRUE, NULL) AS won,
       count(*) AS maps
FROM played_maps
GROUP BY ALL
