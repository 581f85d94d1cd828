SELECT match_id, match_date, team_1, team_2, best_of::BIGINT // 2 + 1 AS maps_to_win FROM match_rows
