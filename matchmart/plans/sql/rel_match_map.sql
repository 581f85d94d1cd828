SELECT match_id, map_id, map_name, result_1 AS team1_score, result_2 AS team2_score,
       CASE starting_ct WHEN label_1 THEN 1 WHEN label_2 THEN 2 END::SMALLINT AS starting_ct_slot,
       CASE map_winner WHEN label_1 THEN 1 WHEN label_2 THEN 2 END::SMALLINT AS winner_slot,
       ct_1 AS team1_ct, t_1 AS team1_t, ct_2 AS team2_ct, t_2 AS team2_t
FROM typed_results JOIN dim_map USING (map_name)
WHERE match_id IN (SELECT match_id FROM typed_picks)
