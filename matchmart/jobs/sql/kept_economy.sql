SELECT DISTINCT * FROM economy t
WHERE to_json(t)::VARCHAR IN (SELECT cells FROM row_verdicts WHERE verdict = 'kept')
