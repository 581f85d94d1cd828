SELECT map_name,
       CASE starting_ct WHEN team_1 THEN 1 WHEN team_2 THEN 2 END::SMALLINT AS starting_ct_slot,
       CASE map_winner WHEN team_1 THEN 1 WHEN team_2 THEN 2 END::SMALLINT AS winner_slot,
       count(*) AS maps
FROM played_maps
GROUP BY ALL
