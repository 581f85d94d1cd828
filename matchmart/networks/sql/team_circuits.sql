WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([team_1, team_2]) AS team_name, unnest([team_2, team_1]) AS other
    FROM paired_matches
    WHERE team_1 <> team_2
), reached (origin, team_name) AS (
    SELECT team_name, team_name FROM links GROUP BY team_name HAVING team_name < min(other)
    UNION SELECT origin, other FROM reached JOIN links USING (team_name)
)
SELECT team_name, min(origin) AS circuit, count(*) OVER (PARTITION BY circuit) AS circuit_size,
       count(DISTINCT other) AS opponents
FROM reached JOIN links USING (team_name)
GROUP BY team_name
