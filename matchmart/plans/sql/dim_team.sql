SELECT row_number() OVER (ORDER BY team_name) AS team_id, team_name
FROM (
    SELECT unnest([team_1, team_2]) AS team_name FROM typed_picks
    UNION SELECT unnest([team_1, team_2]) FROM typed_results
    UNION SELECT unnest([team_1, team_2]) FROM typed_economy
    UNION SELECT unnest([team_name, opponent_name]) FROM typed_players
)
WHERE team_name IS NOT NULL
