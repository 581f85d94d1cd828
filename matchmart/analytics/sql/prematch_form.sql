WITH dated AS (SELECT * FROM team_maps JOIN match_dates USING (match_id))
SELECT now.match_id, now.team_name, now.match_date,
       count(*) FILTER (now.match_date - past.match_date <= 90) AS prior_maps,
       count(*) FILTER (now.match_date - past.match_date <= 90 AND past.won) AS prior_wins,
       prior_wins / nullif(prior_maps, 0) AS prior_win_rate,
       (now.match_date - max(past.match_date))::INTEGER AS rest_days
FROM (SELECT DISTINCT match_id, team_name, match_date FROM dated) now
LEFT JOIN dated past ON past.team_name = now.team_name AND past.match_date < now.match_date
GROUP BY 1, 2, 3
