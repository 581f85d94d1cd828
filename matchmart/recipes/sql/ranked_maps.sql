SELECT match_id, map_name, rank_1, rank_2 FROM played_maps WHERE ifnull(rank_1, rank_2) IS NOT NULL
