-- The raw results feed with the winning deliveries in place of the rows of their played maps.
SELECT * FROM results r
WHERE NOT EXISTS (
    SELECT 1 FROM latest_deliveries d
    WHERE d.match_id = try_cast(regexp_replace(r.match_id, '\D', '', 'g') AS BIGINT)
      AND d.map_name = trim(r._map, ' ')
)
UNION ALL BY NAME
SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM results_late
WHERE delivery_id IN (SELECT delivery_id FROM latest_deliveries)
