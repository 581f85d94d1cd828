SELECT cell, count(*) AS n_cells,
       try_cast(regexp_replace(cell, '^\D*$|[^\d.-]', '', 'g') AS DECIMAL(18, 6))::DOUBLE AS reading
FROM (SELECT unnest([*COLUMNS('_(kast|adr|rating)$')]) AS cell FROM players)
GROUP BY cell
