-- Every cell of a numeric column, with what cleaning leaves of it and whether that can be read.
WITH cells AS (
    SELECT feed, cells, unnest(map_entries(cells::JSON::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM keyed_rows
), kinds AS (
    SELECT feed, cells, key AS column_name, value AS cell,
           CASE WHEN key LIKE '%\_id' ESCAPE '\' THEN 'id'
                WHEN regexp_matches(key, '_(kast|adr|rating)$') THEN 'decimal'
                WHEN regexp_matches(key, '^(best_of|(result|ct|t|map_wins|rank)_.)$')
                  OR regexp_matches(key, '_(t1|t2|kills|assists|deaths)$') THEN 'integer'
           END AS kind
    FROM cells
)
SELECT *,
       if(kind = 'decimal', regexp_replace(cell, '[^\d.-]', '', 'g'),
          regexp_replace(cell, '\D', '', 'g'))
           AS rest,
       CASE kind WHEN 'id' THEN try_cast(rest AS BIGINT) IS NOT NULL
                 WHEN 'integer' THEN try_cast(rest AS INTEGER) IS NOT NULL
                 ELSE regexp_matches(rest, '\d') AND try_cast(rest AS DECIMAL(18, 6)) IS NOT NULL
       END AS readable
FROM kinds
WHERE kind IS NOT NULL
