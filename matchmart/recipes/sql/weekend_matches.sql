SELECT match_id, match_date, team_1, team_2 FROM match_rows WHERE isodow(match_date) >= 6
