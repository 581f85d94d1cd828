SELECT cell, count(*) AS n_cells
FROM (
    SELECT unnest([*COLUMNS('^(t1_|t2_|left_)')]) AS cell FROM picks
    UNION ALL SELECT _map FROM results
    UNION ALL SELECT _map FROM economy
    UNION ALL SELECT unnest([map_1, map_2, map_3]) FROM players
)
GROUP BY cell
