SELECT match_id, map_id, map_name, round_number, t1_value AS team1_value, t2_value AS team2_value,
       CASE round_winner WHEN label_1 THEN 1 WHEN label_2 THEN 2 END::SMALLINT AS winner_slot,
       t1_start, t2_start
FROM typed_rounds JOIN dim_map USING (map_name) SEMI JOIN rel_match_map USING (match_id, map_name)
WHERE coalesce(t1_value, t2_value) IS NOT NULL
