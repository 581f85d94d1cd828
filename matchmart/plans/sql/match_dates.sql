-- The earliest date of each dated match.
SELECT match_id, min(match_date) AS match_date
FROM typed_picks
WHERE match_id IS NOT NULL AND match_date IS NOT NULL
GROUP BY match_id
