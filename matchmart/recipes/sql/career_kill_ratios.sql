SELECT player_id, sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths,
       sum(kills) / nullif(sum(deaths), 0) AS kd_ratio
FROM player_lines
GROUP BY player_id
