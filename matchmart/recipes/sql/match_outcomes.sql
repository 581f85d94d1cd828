SELECT match_id, max(match_winner) AS match_winner, max(COLUMNS('^(map_wins|rank)_'))
FROM typed_results
WHERE match_id IS NOT NULL
GROUP BY match_id
