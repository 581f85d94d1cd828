WITH headers AS (
    SELECT file_id, [ifnull(name, '') FOR name IN fields] AS names
    FROM csv_fields
    WHERE record_no = 0
), files AS (
    SELECT file_id, names,
           count(*) FILTER (record_no <> 0) AS n_records,
           count(*) FILTER (record_no <> 0 AND len(fields) IS DISTINCT FROM len(names)) AS misfits
    FROM csv_fields LEFT JOIN headers USING (file_id)
    GROUP BY file_id, names
)
SELECT file_id, n_records,
       len(names)::INTEGER AS n_columns,
       if(names IS NULL, NULL, misfits) AS bad_records,
       (17 - len([name FOR name IN list_distinct(names) IF regexp_full_match(name,
           'match_id|date|event_id|best_of|system|inverted_teams|team_[12]'
           || '|t[12]_removed_[123]|t[12]_picked_1|left_over')]))::INTEGER AS missing_columns,
       list_unique(names) < len(names) AS repeated_header,
       (bad_records = 0 AND missing_columns = 0 AND NOT repeated_header) IS TRUE AS loadable
FROM files
