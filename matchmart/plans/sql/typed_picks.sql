-- Every picks row with its cells read as their kinds.
SELECT try_cast(regexp_replace(COLUMNS('_id$'), '\D', '', 'g') AS BIGINT),
       CASE WHEN regexp_full_match(date, ' *[1-9]\d{3}-\d\d?-\d\d? *')
            THEN try_strptime(trim(date, ' '), '%Y-%m-%d')
            WHEN regexp_full_match(date, ' *\d\d?/\d\d?/[1-9]\d{3} *')
            THEN try_strptime(trim(date, ' '), '%d/%m/%Y')
       END::DATE AS match_date,
       try_cast(regexp_replace(best_of, '\D', '', 'g') AS INTEGER) AS best_of,
       system,
       CASE WHEN regexp_full_match(lower(inverted_teams), ' *(true|t|1|yes|y) *') THEN true
            WHEN regexp_full_match(lower(inverted_teams), ' *(false|f|0|no|n) *') THEN false
       END AS inverted_teams,
       nullif(trim(COLUMNS('^(team_|t1_|t2_|left_)'), ' '), '')
FROM picks
