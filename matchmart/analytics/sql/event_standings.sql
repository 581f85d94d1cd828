SELECT event_id, event_name, team_name,
       count(*) AS games,
       count(*) FILTER (is_winner) AS wins,
       sum(score_for - score_against)::BIGINT AS round_diff,
       (rank() OVER (PARTITION BY event_id ORDER BY wins DESC, round_diff DESC))::INTEGER AS place
FROM team_games JOIN dim_event USING (event_id)
GROUP BY 1, 2, 3
