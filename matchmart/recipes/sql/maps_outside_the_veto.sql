SELECT match_id, map_name, count(*) AS n_rows
FROM played_maps
ANTI JOIN (SELECT * FROM veto_cells WHERE action_type <> 'ban') USING (match_id, map_name)
GROUP BY ALL
