SELECT player_id, map_slot, count(*) AS maps, sum(kills)::BIGINT AS kills
FROM player_lines GROUP BY ALL
