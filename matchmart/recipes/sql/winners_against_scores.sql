SELECT match_id, map_name, team_1, team_2, result_1, result_2, map_winner
FROM played_maps
WHERE map_winner IN (team_1, team_2)
  AND if(map_winner = team_1, result_1 > result_2, result_2 > result_1) IS NOT TRUE
