SELECT row_number() OVER (ORDER BY map_name) AS map_id, map_name
FROM (
    SELECT map_name FROM typed_results
    UNION SELECT map_name FROM typed_economy
    UNION SELECT unnest([*COLUMNS('^(t1_|t2_|left_)')]) FROM typed_picks
    UNION SELECT unnest([map_1, map_2, map_3]) FROM typed_players
)
WHERE map_name IS NOT NULL
