SELECT player_id, count(*) AS maps_played, sum(kills)::BIGINT AS kills,
       sum(deaths)::BIGINT AS deaths,
       sum(rating)::DOUBLE / count(rating) AS avg_rating
FROM (SELECT DISTINCT player_id, match_id, map_name, kills, deaths, rating FROM player_lines)
GROUP BY player_id
