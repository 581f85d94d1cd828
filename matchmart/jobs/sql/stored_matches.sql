SELECT * FROM rel_match
