-- The players rows with a match id and a player id.
SELECT * FROM typed_players WHERE match_id IS NOT NULL AND player_id IS NOT NULL
