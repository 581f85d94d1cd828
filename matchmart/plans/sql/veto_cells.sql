-- Every non-blank veto cell of the picks rows that have a match id.
SELECT *,
       CASE WHEN action_idx <= 6 THEN 'ban' WHEN action_idx <= 8 THEN 'pick' ELSE 'decider' END
           AS action_type,
       CASE WHEN action_idx < 9 THEN if(action_idx % 2 = 1, team_1, team_2) END AS team_name
FROM (
    SELECT match_id, match_date, team_1, team_2,
           unnest(range(1, 10))::INTEGER AS action_idx,
           unnest([t1_removed_1, t2_removed_1, t1_removed_2, t2_removed_2, t1_removed_3,
                   t2_removed_3, t1_picked_1, t2_picked_1, left_over]) AS map_name
    FROM typed_picks
)
WHERE match_id IS NOT NULL AND map_name IS NOT NULL
