WITH original AS (
    SELECT match_id, map_name, team_1, team_2, result_1, result_2
    FROM typed_results
    WHERE match_id IS NOT NULL AND map_name IS NOT NULL
)
SELECT *, NULL::BIGINT AS delivery_id, 'kept' AS status
FROM original ANTI JOIN latest_deliveries USING (match_id, map_name)
UNION ALL BY NAME
SELECT * EXCLUDE (n_deliveries), 'updated' AS status
FROM latest_deliveries SEMI JOIN original USING (match_id, map_name)
UNION ALL BY NAME
SELECT * EXCLUDE (n_deliveries), 'inserted' AS status
FROM latest_deliveries ANTI JOIN original USING (match_id, map_name)
