WITH sides AS (
    SELECT match_id, map_name, winners,
           unnest([team_1, team_2]) AS team_name, unnest([team_2, team_1]) AS opponent_name
    FROM typed_economy
    WHERE match_id IS NOT NULL AND map_name IS NOT NULL AND team_1 <> team_2
), traced AS (
    SELECT *, [len([w FOR w IN winners[:n] IF w = opponent_name])
               - len([w FOR w IN winners[:n] IF w = team_name]) FOR n IN range(1, 31)] AS deficits
    FROM sides
    WHERE len([w FOR w IN winners IF w = team_name]) >= 16
)
SELECT match_id, map_name, team_name, opponent_name,
       list_max(deficits)::INTEGER AS max_deficit,
       list_position(deficits, list_max(deficits))::INTEGER AS deficit_round
FROM traced
WHERE max_deficit >= 5
