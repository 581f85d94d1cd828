WITH unseen AS (
    SELECT nullif(trim(unnest([team_1, team_2]), ' '), '') AS team_name FROM results_late
    EXCEPT SELECT team_name FROM dim_team
)
SELECT team_name, team_id, team_id AS previous_id, false AS is_new FROM dim_team
UNION ALL
SELECT team_name, (SELECT count(*) FROM dim_team) + row_number() OVER (ORDER BY team_name), NULL,
       true
FROM unseen
WHERE team_name IS NOT NULL
