SELECT feed AS table_name, key AS column_name,
       count(*) AS n_rows,
       count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       ifnull(sum(length(value)), 0)::BIGINT AS n_chars
FROM (
    SELECT feed, unnest(map_entries(cells::JSON::MAP(VARCHAR, VARCHAR)), recursive := true)
    FROM keyed_rows
)
GROUP BY 1, 2
