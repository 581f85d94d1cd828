SELECT min(match_date) AS lowest, max(match_date) AS highest FROM match_rows
