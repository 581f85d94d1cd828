SELECT event_id, max(event_name) AS event_name
FROM (
    SELECT event_id, event_name FROM typed_players
    UNION ALL BY NAME SELECT event_id FROM typed_picks
    UNION ALL BY NAME SELECT event_id FROM typed_results
    UNION ALL BY NAME SELECT event_id FROM typed_economy
)
WHERE event_id IS NOT NULL
GROUP BY event_id
