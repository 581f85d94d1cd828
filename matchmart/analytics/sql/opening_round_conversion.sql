SELECT team_name,
       count(*) AS openings,
       count(*) FILTER (winners[n] = team_name) AS openings_won,
       count(*) FILTER (winners[n] = team_name AND winners[n + 1] IN (team_1, team_2))
           AS follow_ups,
       count(*) FILTER (winners[n] = team_name AND winners[n + 1] = team_name) AS converted,
       converted / nullif(follow_ups, 0) AS conversion_rate
FROM (
    SELECT *, unnest([1, 1, 16, 16]) AS n, unnest([team_1, team_2, team_1, team_2]) AS team_name
    FROM typed_economy
    WHERE match_id IS NOT NULL AND map_name IS NOT NULL AND team_1 <> team_2
)
WHERE winners[n] IN (team_1, team_2)
GROUP BY team_name
