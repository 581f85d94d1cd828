SELECT match_id AS cell, count(*) AS n_cells,
       try_cast(regexp_replace(cell, '\D', '', 'g') AS BIGINT) AS reading
FROM results
GROUP BY cell
