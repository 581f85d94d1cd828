WITH days AS (
    SELECT unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM paired_matches
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_sk, full_date,
       day(full_date)::SMALLINT AS day,
       month(full_date)::SMALLINT AS month,
       year(full_date)::SMALLINT AS year,
       isodow(full_date)::SMALLINT AS iso_dow,
       weekofyear(full_date)::SMALLINT AS iso_week,
       dayname(full_date) IN ('Saturday', 'Sunday') AS is_weekend
FROM days
