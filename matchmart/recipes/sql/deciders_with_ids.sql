SELECT DISTINCT map_name, match_id, map_id
FROM match_rows JOIN dim_map ON map_name = left_over
WHERE map_name <> '0.0'
