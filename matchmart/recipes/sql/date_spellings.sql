SELECT date AS cell, count(*) AS n_cells,
       CASE WHEN regexp_full_match(cell, ' *([1-9]\d{3}-\d\d?-\d\d?|\d\d?/\d\d?/[1-9]\d{3}) *')
            THEN try_strptime(trim(cell, ' '), ['%Y-%m-%d', '%d/%m/%Y'])::DATE
       END AS reading
FROM picks
GROUP BY cell
