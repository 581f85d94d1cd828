-- Every row of the four feeds with its cleaned key, and its raw cells as JSON.
SELECT feed, try_cast(regexp_replace(match_id, '\D', '', 'g') AS BIGINT) AS match_id, detail, cells
FROM (
    SELECT 'picks' AS feed, match_id, '' AS detail, to_json(t)::VARCHAR AS cells FROM picks t
    UNION ALL SELECT 'results', match_id, nullif(trim(_map, ' '), ''), to_json(t)::VARCHAR
    FROM results t
    UNION ALL SELECT 'economy', match_id, nullif(trim(_map, ' '), ''), to_json(t)::VARCHAR
    FROM economy t
    UNION ALL SELECT 'players', match_id,
        try_cast(regexp_replace(player_id, '\D', '', 'g') AS BIGINT)::VARCHAR, to_json(t)::VARCHAR
    FROM players t
)
