-- The distinct feed rows with a malformed cell, leaving aside the statistics of blank map slots.
SELECT feed, cells
FROM numeric_cells
WHERE rest <> '' AND NOT readable
  AND (NOT regexp_matches(column_name, '^m\d_')
       OR trim(cells ->> ('map_' || column_name[2]), ' ') <> '')
UNION
SELECT 'picks', to_json(t)::VARCHAR
FROM picks t
WHERE trim(date, ' ') <> ''
  AND (NOT regexp_full_match(date, ' *([1-9]\d{3}-\d\d?-\d\d?|\d\d?/\d\d?/[1-9]\d{3}) *')
       OR try_strptime(trim(date, ' '), ['%Y-%m-%d', '%d/%m/%Y']) IS NULL)
