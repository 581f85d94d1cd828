SELECT match_id, match_date, p.event_id, p.team_1, p.team_2, map_name, result_1, result_2
FROM paired_matches p JOIN typed_results USING (match_id)
WHERE match_date IS NOT NULL AND map_name IS NOT NULL
