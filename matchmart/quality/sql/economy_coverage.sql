WITH played AS (
    SELECT DISTINCT match_id, map_name FROM typed_results WHERE map_name IS NOT NULL
), covered AS (
    SELECT DISTINCT match_id, map_name, true AS is_covered
    FROM typed_rounds
    WHERE coalesce(t1_value, t2_value) IS NOT NULL
), match_events AS (
    SELECT match_id, max(event_id) AS event_id FROM typed_picks GROUP BY match_id
)
SELECT event_id, count(*) AS played_maps, count(is_covered) AS covered_maps,
       covered_maps / played_maps AS coverage
FROM played JOIN match_events USING (match_id) LEFT JOIN covered USING (match_id, map_name)
WHERE event_id IS NOT NULL
GROUP BY event_id
