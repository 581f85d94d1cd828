WITH stat_values AS (
    SELECT player_id, match_id, map_name,
           unnest(['kills', 'assists', 'deaths']) AS stat,
           unnest([kills, assists, deaths]) AS stat_value
    FROM player_lines
), centred AS (
    SELECT *, median(stat_value::DOUBLE) OVER (PARTITION BY player_id, stat) AS median_value
    FROM stat_values
    QUALIFY count(stat_value) OVER (PARTITION BY player_id, stat) >= 30
)
SELECT *, median(abs(stat_value - median_value)) OVER (PARTITION BY player_id, stat) AS mad
FROM centred
QUALIFY mad > 0 AND abs(stat_value - median_value) > 8 * mad
