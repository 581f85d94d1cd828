SELECT event_id,
       strftime(min(match_date), '%Y%m%d')::INTEGER AS first_sk,
       strftime(max(match_date), '%Y%m%d')::INTEGER AS last_sk
FROM match_rows
GROUP BY event_id
