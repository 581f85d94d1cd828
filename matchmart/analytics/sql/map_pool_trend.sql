WITH played AS (
    SELECT DISTINCT match_id, map_name, date_trunc('month', match_date) AS month
    FROM typed_results JOIN match_dates USING (match_id)
    WHERE map_name IS NOT NULL
), grid AS (
    SELECT map_name,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM played))
               AS month
    FROM (SELECT DISTINCT map_name FROM played)
)
SELECT strftime(month, '%Y-%m') AS year_month, map_name,
       count(match_id) AS maps_played,
       ifnull(maps_played / nullif(sum(maps_played) OVER (PARTITION BY month), 0), 0) AS share,
       maps_played - lag(maps_played) OVER (PARTITION BY map_name ORDER BY month) AS maps_change
FROM grid LEFT JOIN played USING (map_name, month)
GROUP BY month, map_name
