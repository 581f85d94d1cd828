WITH reported AS (
    SELECT * FROM typed_results QUALIFY count(*) OVER (PARTITION BY match_id, map_name) = 1
), recorded AS (
    SELECT match_id, map_name, winners
    FROM typed_economy QUALIFY count(*) OVER (PARTITION BY match_id, map_name) = 1
), sides AS (
    SELECT match_id, map_name, winners,
           unnest([team_1, team_2]) AS team_name,
           unnest([ct_1::BIGINT + t_1, ct_2::BIGINT + t_2]) AS reported_rounds
    FROM reported JOIN recorded USING (match_id, map_name)
    WHERE team_1 <> team_2 AND list_has_any(winners, [team_1, team_2])
)
SELECT * EXCLUDE (winners), len([w FOR w IN winners IF w = team_name]) AS counted_rounds
FROM sides
WHERE reported_rounds <> counted_rounds
