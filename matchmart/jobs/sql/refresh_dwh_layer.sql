SELECT *, max(bad_rows) OVER () = 0 AND NOT EXISTS (SELECT * FROM malformed_rows) AS published
FROM dwh_key_counts
