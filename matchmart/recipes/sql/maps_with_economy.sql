SELECT match_id, map_name, team_1, team_2, result_1, result_2
FROM played_maps SEMI JOIN typed_economy USING (match_id, map_name)
