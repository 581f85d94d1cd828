WITH outcomes AS (
    SELECT match_id, max(COLUMNS('^(match_winner|map_wins_|rank_)'))
    FROM typed_results
    GROUP BY match_id
)
SELECT match_id, match_date, event_id,
       (SELECT team_id FROM dim_team WHERE team_name = team_1) AS team1_id, team_1 AS team1_name,
       (SELECT team_id FROM dim_team WHERE team_name = team_2) AS team2_id, team_2 AS team2_name,
       best_of, system, inverted_teams, match_winner, map_wins_1, map_wins_2, rank_1, rank_2
FROM paired_matches LEFT JOIN outcomes USING (match_id)
