SELECT match_id, map_id, map_name, event_id, strftime(match_date, '%Y%m%d')::INTEGER AS date_sk,
       team_id, team_name,
       (SELECT o.team_id FROM dim_team o WHERE o.team_name = opponent_name) AS opponent_id,
       opponent_name, team_slot, score_for, score_against,
       score_for - score_against AS round_diff, is_winner
FROM team_games JOIN dim_map USING (map_name) JOIN dim_team USING (team_name)
