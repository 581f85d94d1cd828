SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b,
       count(*) AS meetings, (sum(meetings) OVER ())::BIGINT AS total_meetings
FROM paired_matches
WHERE team_1 <> team_2
GROUP BY 1, 2
QUALIFY meetings * 1000 >= total_meetings
