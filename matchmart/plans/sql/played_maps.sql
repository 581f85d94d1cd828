-- The results rows with a match id and a map.
SELECT * FROM typed_results WHERE match_id IS NOT NULL AND map_name IS NOT NULL
