-- Every pair of a results row and a dated picks row of its match, once for each team of picks.
SELECT match_id, map_name, p.event_id, match_date, best_of,
       unnest([1, 2])::SMALLINT AS team_slot,
       unnest([p.team_1, p.team_2]) AS team_name,
       unnest([p.team_2, p.team_1]) AS opponent_name,
       ifnull(unnest([result_1, result_2]), 0) AS score_for,
       ifnull(unnest([result_2, result_1]), 0) AS score_against,
       unnest([result_1 > result_2, result_2 > result_1]) IS TRUE AS is_winner
FROM paired_matches p JOIN typed_results USING (match_id)
WHERE match_date IS NOT NULL AND map_name IS NOT NULL
