SELECT match_date, count(DISTINCT match_id) AS matches
FROM (
    SELECT unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY))::DATE
               AS match_date
    FROM match_rows
) LEFT JOIN match_rows USING (match_date)
GROUP BY match_date
