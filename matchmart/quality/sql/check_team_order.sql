SELECT DISTINCT match_id,
       p.team_1 AS picks_team_1, p.team_2 AS picks_team_2,
       r.team_1 AS results_team_1, r.team_2 AS results_team_2,
       if(p.team_1 = r.team_2 AND p.team_2 = r.team_1, 'swapped', 'different') AS verdict,
       (match_id IN (SELECT match_id FROM typed_picks WHERE inverted_teams)) IS TRUE AS flagged
FROM paired_matches p JOIN typed_results r USING (match_id)
WHERE r.team_1 IS NOT NULL AND r.team_2 IS NOT NULL
  AND (p.team_1 <> r.team_1 OR p.team_2 <> r.team_2)
