SELECT cell, count(*) AS n_cells,
       try_cast(regexp_replace(cell, '\D', '', 'g') AS INTEGER) AS reading
FROM (SELECT unnest([*COLUMNS('_t[12]$')]) AS cell FROM economy)
GROUP BY cell
