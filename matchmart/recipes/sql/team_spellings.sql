SELECT cell, count(*) AS n_cells, nullif(trim(cell, ' '), '') AS reading
FROM (SELECT unnest([team_1, team_2]) AS cell FROM results)
GROUP BY cell
