WITH ranks AS (SELECT match_id, max(COLUMNS('^rank_')) FROM typed_results GROUP BY match_id)
SELECT least(abs(rank_1 - rank_2) // 10 * 10, 100) AS gap_from,
       count(*) AS maps,
       count(*) FILTER (sign(result_1 - result_2) = sign(rank_1 - rank_2)) AS upsets,
       upsets / maps AS upset_rate
FROM scored_maps JOIN ranks USING (match_id)
WHERE rank_1 <> rank_2
GROUP BY 1
