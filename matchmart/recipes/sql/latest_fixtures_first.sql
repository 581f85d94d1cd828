SELECT match_id, match_date, team_1, team_2 FROM match_rows ORDER BY 2 DESC NULLS LAST, 1
