SELECT reference_name, match_id, count(*) AS n_rows
FROM (
    SELECT feed || '_to_picks' AS reference_name, match_id
    FROM keyed_rows ANTI JOIN typed_picks USING (match_id)
    UNION ALL
    SELECT 'economy_to_results', match_id
    FROM typed_economy ANTI JOIN typed_results USING (match_id, map_name)
    WHERE map_name IS NOT NULL
)
WHERE match_id IS NOT NULL
GROUP BY reference_name, match_id
