-- The picks rows with a match id.
SELECT * FROM typed_picks WHERE match_id IS NOT NULL
