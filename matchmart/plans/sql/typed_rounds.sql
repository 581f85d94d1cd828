-- All thirty rounds of every economy row that has a match id and a map.
SELECT * EXCLUDE (values_1, values_2, winners),
       generate_subscripts(winners, 1)::INTEGER AS round_number,
       unnest(values_1) AS t1_value,
       unnest(values_2) AS t2_value,
       unnest(winners) AS round_winner
FROM typed_economy
WHERE match_id IS NOT NULL AND map_name IS NOT NULL
