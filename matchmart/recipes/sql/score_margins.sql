SELECT map_name, result_1 - result_2 AS margin, count(*) AS maps FROM played_maps GROUP BY 1, 2
