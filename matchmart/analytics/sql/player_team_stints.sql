WITH moves AS (
    SELECT *, team_name IS DISTINCT FROM lag(team_name) OVER career AS moved
    FROM appearances JOIN match_dates USING (match_id)
    WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id, team_name)
), numbered AS (
    SELECT *, (sum(moved::INTEGER) OVER career)::INTEGER AS stint_no
    FROM moves
    WINDOW career AS (PARTITION BY player_id ORDER BY match_date, match_id, team_name)
)
SELECT player_id, stint_no, team_name,
       count(*) AS matches, min(match_date) AS first_date, max(match_date) AS last_date,
       lead(first_date) OVER (PARTITION BY player_id ORDER BY stint_no) AS valid_to
FROM numbered
GROUP BY player_id, stint_no, team_name
