SELECT * FROM scored_maps JOIN match_dates USING (match_id)
