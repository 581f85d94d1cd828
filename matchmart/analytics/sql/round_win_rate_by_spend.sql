SELECT least(own // 5000 * 5000, 30000) AS own_band,
       least(other // 5000 * 5000, 30000) AS other_band,
       count(*) AS rounds, count(*) FILTER (won) AS wins, wins / rounds AS win_rate
FROM (
    SELECT unnest([t1_value, t2_value]) AS own,
           unnest([t2_value, t1_value]) AS other,
           unnest([team_1, team_2]) = round_winner AS won
    FROM typed_rounds
    WHERE team_1 <> team_2 AND round_winner IN (team_1, team_2)
      AND t1_value IS NOT NULL AND t2_value IS NOT NULL
)
GROUP BY 1, 2
