SELECT event_id, event_name, date_trunc('week', match_date)::DATE AS week_start,
       count(DISTINCT match_id) AS matches
FROM paired_matches JOIN dim_event USING (event_id)
WHERE event_name IS NOT NULL AND match_date IS NOT NULL
GROUP BY ALL
