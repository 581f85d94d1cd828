WITH sides AS (
    SELECT match_id,
           unnest([1, 2])::SMALLINT AS team_slot,
           unnest([team_1, team_2]) AS team_name,
           unnest([team_2, team_1]) AS other_name
    FROM typed_picks
    WHERE match_id IS NOT NULL
), outcomes AS (
    SELECT match_id,
           [max(rank_1), max(rank_2)] AS ranks,
           [max(map_wins_1), max(map_wins_2)] AS wins,
           max(nullif(trim(match_winner, ' '), '')) AS winner
    FROM typed_results
    GROUP BY match_id
)
SELECT match_id, team_slot, team_id, team_name,
       ranks[team_slot] AS rank,
       wins[team_slot] AS map_wins,
       CASE winner WHEN team_name THEN true WHEN other_name THEN false END AS is_winner
FROM sides JOIN dim_team USING (team_name) LEFT JOIN outcomes USING (match_id)
