SELECT team_name,
       sign(millionths) * ((abs(millionths) + 500 * n) // (1000 * n)) / 1000 AS avg_rating,
       n AS maps_played
FROM (
    SELECT team_name, (sum(rating) * 1000000)::HUGEINT AS millionths, count(rating) AS n
    FROM player_lines
    GROUP BY team_name
)
WHERE n > 0
