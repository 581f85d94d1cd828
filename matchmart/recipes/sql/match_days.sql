SELECT match_date, count(DISTINCT match_id) AS matches,
       day(match_date)::SMALLINT AS day,
       month(match_date)::SMALLINT AS month,
       year(match_date)::SMALLINT AS year,
       isodow(match_date)::SMALLINT AS iso_dow,
       weekofyear(match_date)::SMALLINT AS iso_week,
       isodow(match_date) >= 6 AS is_weekend
FROM match_rows
GROUP BY match_date
