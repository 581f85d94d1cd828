SELECT match_id, map_id, map_name, result_1, result_2, map_winner, starting_ct, ct_1, t_1, ct_2, t_2
FROM typed_results JOIN dim_map USING (map_name)
WHERE match_id IN (SELECT match_id FROM paired_matches)
