SELECT system, count(*) AS matches FROM match_rows WHERE regexp_matches(system, '[^ ]') GROUP BY 1
