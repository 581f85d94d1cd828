WITH both_states AS (
    SELECT false AS merged, match_id, result_1, result_2
    FROM typed_results WHERE map_name IS NOT NULL
    UNION ALL SELECT true, match_id, result_1, result_2 FROM upsert_late_results
), games AS (
    SELECT merged, strftime(match_date, '%Y-%m') AS year_month,
           unnest([team_1, team_2]) AS team_name,
           unnest([result_1 > result_2, result_2 > result_1]) AS won
    FROM both_states JOIN paired_matches USING (match_id)
    WHERE match_date IS NOT NULL
)
SELECT year_month, team_name,
       count(*) FILTER (NOT merged) AS games_before,
       count(*) FILTER (NOT merged AND won) AS wins_before,
       count(*) FILTER (merged) AS games_after,
       count(*) FILTER (merged AND won) AS wins_after
FROM games
GROUP BY year_month, team_name
HAVING games_before <> games_after OR wins_before <> wins_after
