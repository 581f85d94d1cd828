SELECT file_id, record_no,
       cell['match_id'] AS match_id, cell['date'] AS date, cell['event_id'] AS event_id,
       cell['best_of'] AS best_of, cell['system'] AS system,
       cell['inverted_teams'] AS inverted_teams, cell['team_1'] AS team_1, cell['team_2'] AS team_2,
       cell['t1_removed_1'] AS t1_removed_1, cell['t1_removed_2'] AS t1_removed_2,
       cell['t1_removed_3'] AS t1_removed_3, cell['t2_removed_1'] AS t2_removed_1,
       cell['t2_removed_2'] AS t2_removed_2, cell['t2_removed_3'] AS t2_removed_3,
       cell['t1_picked_1'] AS t1_picked_1, cell['t2_picked_1'] AS t2_picked_1,
       cell['left_over'] AS left_over
FROM (
    SELECT file_id, body.record_no,
           if(loadable, map([ifnull(name, '') FOR name IN head.fields], body.fields), NULL) AS cell
    FROM csv_fields body JOIN csv_fields head USING (file_id) JOIN csv_file_report USING (file_id)
    WHERE loadable AND head.record_no = 0 AND body.record_no <> 0
)
