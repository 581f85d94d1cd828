SELECT match_id, match_date, team_1, team_2,
       (SELECT team_id FROM dim_team WHERE team_name = team_1) AS team1_id,
       (SELECT team_id FROM dim_team WHERE team_name = team_2) AS team2_id
FROM match_rows
