SELECT feed, column_name,
       count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (rest = '') AS n_emptied,
       count(*) FILTER (rest <> '' AND NOT readable) AS n_malformed,
       count(*) FILTER (readable AND rest <> cell) AS n_altered,
       count(*) FILTER (readable AND rest = cell) AS n_intact
FROM numeric_cells
GROUP BY feed, column_name
