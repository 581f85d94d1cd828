SELECT label_name,
       CASE WHEN ifnull(trim(label, ' '), '') = '' THEN 'missing'
            WHEN label = team_1 THEN 'slot_1'
            WHEN label = team_2 THEN 'slot_2'
            WHEN trim(label, ' ') IN (team_1, team_2) THEN 'padded'
            WHEN trim(label, ' ') IN ('1', '2') THEN 'code'
            ELSE 'other'
       END AS verdict,
       count(*) AS n_cells
FROM (
    SELECT team_1, team_2,
           unnest(['map_winner', 'starting_ct', 'match_winner']) AS label_name,
           unnest([map_winner, starting_ct, match_winner]) AS label
    FROM typed_results
    UNION ALL SELECT team_1, team_2, 'round_winner', unnest(winners) FROM typed_economy
)
GROUP BY 1, 2
