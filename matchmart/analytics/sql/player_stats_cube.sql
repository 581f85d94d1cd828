SELECT year, map_name, country,
       count(*) AS n_lines, count(DISTINCT player_id) AS n_players,
       sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths,
       sum(rating)::DOUBLE / count(rating) AS avg_rating
FROM (
    SELECT * REPLACE (ifnull(nullif(trim(country, ' '), ''), 'Unknown') AS country),
           year(match_date)::INTEGER AS year
    FROM player_lines JOIN match_dates USING (match_id)
)
GROUP BY CUBE (year, map_name, country)
HAVING n_lines > 0
