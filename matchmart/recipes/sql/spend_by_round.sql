SELECT round_number, count(*) AS rounds, sum(COLUMNS('_value$'))::BIGINT
FROM typed_rounds
WHERE coalesce(t1_value, t2_value) IS NOT NULL
GROUP BY round_number
