-- Each scored map once for each of its teams.
SELECT match_id, map_name,
       unnest([team_1, team_2]) AS team_name,
       unnest([team_2, team_1]) AS opponent_name,
       unnest([result_1 > result_2, result_2 > result_1]) AS won,
       unnest([result_1 < result_2, result_2 < result_1]) AS lost
FROM scored_maps
