WITH actions AS (
    SELECT DISTINCT match_id, team_name, map_name, action_type
    FROM veto_cells
    WHERE team_name IS NOT NULL AND map_name <> '0.0'
), volumes AS (
    SELECT team_name, count(DISTINCT match_id) AS team_matches FROM actions GROUP BY team_name
)
SELECT team_name, map_name,
       count(*) FILTER (action_type = 'ban') AS bans,
       count(*) FILTER (action_type = 'pick') AS picks,
       team_matches, bans / team_matches AS ban_rate, picks / team_matches AS pick_rate
FROM actions JOIN volumes USING (team_name)
GROUP BY team_name, map_name, team_matches
