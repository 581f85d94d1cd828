WITH origins AS (
    SELECT team_name, won, (
        SELECT CASE WHEN bool_or(action_type = 'pick' AND v.team_name = m.team_name) THEN 'own_pick'
                    WHEN bool_or(action_type = 'pick' AND v.team_name = m.opponent_name)
                    THEN 'opponent_pick'
                    WHEN bool_or(action_type = 'decider') THEN 'decider'
                    ELSE 'other' END
        FROM veto_cells v
        WHERE v.match_id = m.match_id AND v.map_name = m.map_name
    ) AS origin
    FROM team_maps m SEMI JOIN typed_picks USING (match_id)
)
SELECT team_name, origin, count(*) AS maps, count(*) FILTER (won) AS wins, wins / maps AS win_rate
FROM origins
GROUP BY team_name, origin
