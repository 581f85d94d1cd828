-- The rows of each warehouse table, and those that share a key or lack the star's event.
WITH judged AS (
    SELECT 'dim_team' AS table_name, count(*) OVER (PARTITION BY team_id) > 1 AS bad FROM dim_team
    UNION ALL SELECT 'dim_map', count(*) OVER (PARTITION BY map_id) > 1 FROM dim_map
    UNION ALL SELECT 'dim_event', count(*) OVER (PARTITION BY event_id) > 1 FROM dim_event
    UNION ALL SELECT 'dim_date', count(*) OVER (PARTITION BY date_sk) > 1 FROM dim_date
    UNION ALL SELECT 'dim_player', count(*) OVER (PARTITION BY player_id) > 1 FROM dim_player
    UNION ALL SELECT 'fact_match', count(*) OVER (PARTITION BY match_id) > 1 FROM fact_match
    UNION ALL SELECT 'fact_match_map', count(*) OVER (PARTITION BY match_id, map_id) > 1
              FROM fact_match_map
    UNION ALL SELECT 'fact_veto_action', count(*) OVER (PARTITION BY match_id, action_idx) > 1
              FROM fact_veto_action
    UNION ALL SELECT 'fact_economy_round',
                     count(*) OVER (PARTITION BY match_id, map_id, round_number) > 1
              FROM fact_economy_round
    UNION ALL SELECT 'fact_player_map', count(*) OVER (PARTITION BY match_id, map_id, player_id) > 1
              FROM fact_player_map
    UNION ALL SELECT 'fact_team_map_result',
                     count(*) OVER (PARTITION BY match_id, map_id, team_id) > 1 OR event_id IS NULL
              FROM fact_team_map_result
    UNION ALL SELECT 'fact_player_map_star',
                     count(*) OVER (PARTITION BY match_id, map_id, player_id) > 1
                         OR event_id IS NULL
              FROM fact_player_map_star
    UNION ALL SELECT unnest(['dim_team', 'dim_map', 'dim_event', 'dim_date', 'dim_player',
                             'fact_match', 'fact_match_map', 'fact_veto_action',
                             'fact_economy_round', 'fact_player_map', 'fact_team_map_result',
                             'fact_player_map_star']), NULL
)
SELECT table_name, count(bad) AS n_rows, count(*) FILTER (bad) AS bad_rows
FROM judged
GROUP BY table_name
