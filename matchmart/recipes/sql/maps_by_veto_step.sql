SELECT action_idx, action_type, map_name, count(*) AS actions
FROM veto_cells
WHERE map_name <> '0.0'
GROUP BY ALL
