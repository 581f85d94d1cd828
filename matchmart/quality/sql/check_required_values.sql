WITH raw AS (
    SELECT 'picks' AS feed, ['match_id', 'date', 'event_id', 'team_1', 'team_2'] AS names,
           count(*) AS n_rows,
           [count(match_id), count(date), count(event_id), count(team_1), count(team_2)] AS filled
    FROM picks
    UNION ALL SELECT 'results', ['match_id', '_map'], count(*), [count(match_id), count(_map)]
    FROM results
    UNION ALL SELECT 'economy', ['match_id', '_map'], count(*), [count(match_id), count(_map)]
    FROM economy
    UNION ALL SELECT 'players', ['match_id', 'player_id', 'team'], count(*),
                     [count(match_id), count(player_id), count(team)] FROM players
), cleaned AS (
    SELECT 'picks' AS feed,
           [count(match_id), count(match_date), count(event_id), count(team_1), count(team_2)]
               AS usable
    FROM typed_picks
    UNION ALL SELECT 'results', [count(match_id), count(map_name)] FROM typed_results
    UNION ALL SELECT 'economy', [count(match_id), count(map_name)] FROM typed_economy
    UNION ALL SELECT 'players', [count(match_id), count(player_id), count(team_name)]
    FROM typed_players
)
SELECT feed, unnest(names) AS column_name, n_rows,
       n_rows - unnest(filled) AS n_raw_null, n_rows - unnest(usable) AS n_missing
FROM raw JOIN cleaned USING (feed)
