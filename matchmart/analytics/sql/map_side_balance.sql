WITH sides AS (SELECT DISTINCT match_id, map_name, ct_1, t_1, ct_2, t_2 FROM typed_results)
SELECT map_name, year(match_date)::INTEGER AS year,
       count(*) AS maps,
       sum(ct_1::BIGINT + ct_2)::BIGINT AS ct_rounds,
       sum(t_1::BIGINT + t_2)::BIGINT AS t_rounds,
       ct_rounds / nullif(ct_rounds + t_rounds, 0) AS ct_share
FROM sides JOIN match_dates USING (match_id)
WHERE COLUMNS('^(map_name|ct_|t_)') IS NOT NULL
GROUP BY 1, 2
