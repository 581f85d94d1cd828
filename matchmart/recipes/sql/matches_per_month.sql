SELECT strftime(match_date, '%Y-%m') AS year_month, count(DISTINCT match_id) AS matches
FROM match_rows
GROUP BY 1
