SELECT match_id, match_date, event_id, best_of, system, inverted_teams
FROM typed_picks
WHERE match_id IS NOT NULL
