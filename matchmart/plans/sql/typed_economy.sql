-- Every economy row, with its thirty rounds as three lists.
SELECT try_cast(regexp_replace(COLUMNS('_id$'), '\D', '', 'g') AS BIGINT),
       nullif(trim(COLUMNS('^team_'), ' '), ''),
       trim(team_1, ' ') AS label_1,
       trim(team_2, ' ') AS label_2,
       nullif(trim(_map, ' '), '') AS map_name,
       t1_start, t2_start,
       [try_cast(regexp_replace(c, '\D', '', 'g') AS INTEGER) FOR c IN [*COLUMNS('_t1$')]]
           AS values_1,
       [try_cast(regexp_replace(c, '\D', '', 'g') AS INTEGER) FOR c IN [*COLUMNS('_t2$')]]
           AS values_2,
       [*COLUMNS('_winner$')] AS winners
FROM economy
