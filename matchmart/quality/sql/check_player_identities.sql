SELECT player_id,
       count(DISTINCT [player_name, country]) AS n_versions,
       count(DISTINCT [player_name]) AS n_names,
       count(DISTINCT [country]) AS n_countries,
       count(*) AS n_rows,
       count(DISTINCT [ifnull(nullif(trim(player_name, ' '), ''), 'Unknown'), country])
           AS n_trimmed_versions
FROM typed_players
WHERE player_id IS NOT NULL
GROUP BY player_id
HAVING n_versions > 1
