-- The rows of each normalized table, and those that share a key with another row.
WITH holders AS (
    SELECT 'team' AS table_name, count(*) OVER (PARTITION BY team_id) AS n FROM dim_team
    UNION ALL SELECT 'map', count(*) OVER (PARTITION BY map_id) FROM dim_map
    UNION ALL SELECT 'event', count(*) OVER (PARTITION BY event_id) FROM dim_event
    UNION ALL SELECT 'match', count(*) OVER (PARTITION BY match_id) FROM rel_match
    UNION ALL SELECT 'match_team', greatest(count(*) OVER (PARTITION BY match_id, team_slot),
                                            count(*) OVER (PARTITION BY match_id, team_id))
              FROM rel_match_team
    UNION ALL SELECT 'match_map', count(*) OVER (PARTITION BY match_id, map_id) FROM rel_match_map
    UNION ALL SELECT 'veto_action', count(*) OVER (PARTITION BY match_id, action_idx)
              FROM rel_veto_action
    UNION ALL SELECT 'economy_round', count(*) OVER (PARTITION BY match_id, map_id, round_number)
              FROM rel_economy_round
    UNION ALL SELECT 'player', count(*) OVER (PARTITION BY player_id) FROM rel_player
    UNION ALL SELECT 'player_map', count(*) OVER (PARTITION BY match_id, map_id, player_id)
              FROM rel_player_map
    UNION ALL SELECT unnest(['team', 'map', 'event', 'match', 'match_team', 'match_map',
                             'veto_action', 'economy_round', 'player', 'player_map']), NULL
)
SELECT table_name, count(n) AS n_rows, count(*) FILTER (n > 1) AS bad_rows
FROM holders
GROUP BY table_name
