SELECT 'picks' AS table_name, count(*) AS n_rows FROM picks
UNION ALL SELECT 'results', count(*) FROM results
UNION ALL SELECT 'economy', count(*) FROM economy
UNION ALL SELECT 'players', count(*) FROM players
