SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b,
       count(DISTINCT match_id) AS matches,
       count(*) AS maps,
       count(*) FILTER (result_1 <> result_2 AND (team_1 < team_2) = (result_1 > result_2))
           AS wins_a,
       count(*) FILTER (result_1 <> result_2 AND (team_1 < team_2) = (result_1 < result_2))
           AS wins_b,
       count(*) FILTER (result_1 = result_2) AS draws,
       sum((result_1 - result_2) * if(team_1 < team_2, 1, -1))::BIGINT AS round_diff_a
FROM scored_maps
GROUP BY 1, 2
