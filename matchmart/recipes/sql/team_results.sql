SELECT *, score_for > score_against AS won, score_for < score_against AS lost
FROM (
    SELECT match_id, map_name, unnest([1, 2])::SMALLINT AS team_slot,
           unnest([team_1, team_2]) AS team_name, unnest([team_2, team_1]) AS opponent_name,
           unnest([result_1, result_2]) AS score_for, unnest([result_2, result_1]) AS score_against
    FROM scored_maps
)
