SELECT match_id, map_name, unnest([1, 2])::SMALLINT AS team_slot,
       unnest([team_1, team_2]) AS team_name, unnest([rank_1, rank_2]) AS rank
FROM played_maps
