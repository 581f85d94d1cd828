SELECT * REPLACE (max(player_name) OVER same_id AS player_name,
                  max(country) OVER same_id AS country)
FROM (
    SELECT DISTINCT * FROM players t
    WHERE to_json(t)::VARCHAR IN (SELECT cells FROM row_verdicts WHERE verdict = 'kept')
)
WINDOW same_id AS (PARTITION BY try_cast(regexp_replace(player_id, '\D', '', 'g') AS BIGINT))
