-- One line per players row with both ids and map slot that names a map.
SELECT * FROM (
    SELECT match_id, player_id, event_id, player_name, country, team_name, opponent, opponent_name,
           unnest([1, 2, 3]) AS map_slot,
           unnest([map_1, map_2, map_3]) AS map_name,
           unnest([m1_kills, m2_kills, m3_kills]) AS kills,
           unnest([m1_assists, m2_assists, m3_assists]) AS assists,
           unnest([m1_deaths, m2_deaths, m3_deaths]) AS deaths,
           unnest([m1_kast, m2_kast, m3_kast]) AS kast,
           unnest([m1_adr, m2_adr, m3_adr]) AS adr,
           unnest([m1_rating, m2_rating, m3_rating]) AS rating
    FROM player_rows
) WHERE map_name IS NOT NULL
