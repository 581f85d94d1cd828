SELECT event_id, match_id, event_name FROM match_rows LEFT JOIN dim_event USING (event_id)
