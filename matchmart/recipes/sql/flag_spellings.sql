SELECT inverted_teams AS cell, count(*) AS n_cells,
       CASE WHEN regexp_full_match(lower(cell), ' *(true|t|1|yes|y) *') THEN true
            WHEN regexp_full_match(lower(cell), ' *(false|f|0|no|n) *') THEN false
       END AS reading
FROM picks
GROUP BY cell
