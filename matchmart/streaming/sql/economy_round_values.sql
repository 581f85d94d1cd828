SELECT * EXCLUDE (map_id, t1_start, t2_start) FROM fact_economy_round
