-- Every results row with its cells read as their kinds.
SELECT try_cast(regexp_replace(COLUMNS('_id$'), '\D', '', 'g') AS BIGINT),
       nullif(trim(COLUMNS('^team_'), ' '), ''),
       trim(team_1, ' ') AS label_1,
       trim(team_2, ' ') AS label_2,
       nullif(trim(_map, ' '), '') AS map_name,
       try_cast(regexp_replace(COLUMNS('^(result|ct|t|map_wins|rank)_'), '\D', '', 'g') AS INTEGER),
       map_winner, starting_ct, match_winner
FROM results
