-- Rates are rounded in whole thousandths, because round() on a double misses some exact halves.
SELECT team_name, count(*) AS games, count(*) FILTER (is_winner) AS wins,
       ((2000 * wins + games) // (2 * games)) / 1000 AS win_rate
FROM team_games
GROUP BY team_name
HAVING games >= 50
