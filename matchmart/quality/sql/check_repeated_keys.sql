SELECT feed, match_id, detail, count(*) AS n_rows, count(DISTINCT cells) AS n_versions
FROM keyed_rows
WHERE match_id IS NOT NULL AND detail IS NOT NULL
GROUP BY feed, match_id, detail
HAVING n_rows > 1
