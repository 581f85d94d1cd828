WITH means AS (
    SELECT event_id, player_id, count(*) AS n, (sum(rating) * 1000000)::HUGEINT AS millionths,
           sign(millionths) * ((abs(millionths) + 500 * n) // (1000 * n)) / 1000 AS avg_rating
    FROM player_lines
    WHERE rating IS NOT NULL AND event_id IS NOT NULL
    GROUP BY event_id, player_id
    HAVING n >= 5
)
SELECT event_id,
       (row_number() OVER (PARTITION BY event_id ORDER BY avg_rating DESC, player_id))::INTEGER
           AS place,
       player_id, avg_rating, n AS maps_played
FROM means
QUALIFY place <= 3
