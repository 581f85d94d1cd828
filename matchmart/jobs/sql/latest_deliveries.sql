-- The winning delivery of each played map, and the map's number of distinct deliveries.
SELECT match_id, map_name, delivery_id, team_1, team_2, result_1, result_2,
       count(DISTINCT delivery_id) OVER (PARTITION BY match_id, map_name) AS n_deliveries
FROM (
    SELECT delivery_id, received_at,
           try_cast(regexp_replace(match_id, '\D', '', 'g') AS BIGINT) AS match_id,
           nullif(trim(_map, ' '), '') AS map_name,
           nullif(trim(COLUMNS('^team_'), ' '), ''),
           try_cast(regexp_replace(COLUMNS('^result_'), '\D', '', 'g') AS INTEGER)
    FROM results_late
)
WHERE match_id IS NOT NULL AND map_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY match_id, map_name ORDER BY received_at DESC, delivery_id DESC
) = 1
