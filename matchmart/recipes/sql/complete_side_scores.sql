SELECT match_id, map_name, ct_1, t_1, ct_2, t_2 FROM played_maps WHERE COLUMNS('^c?t_') IS NOT NULL
