SELECT feed, fate, count(*) AS n_rows, count(DISTINCT match_id) AS n_matches
FROM (
    SELECT feed, match_id,
           CASE WHEN match_id IS NULL THEN 'no_id'
                WHEN match_id IN (SELECT match_id FROM paired_matches WHERE match_date IS NOT NULL)
                THEN 'star'
                WHEN match_id IN (SELECT match_id FROM paired_matches) THEN 'undated'
                WHEN match_id IN (SELECT match_id FROM typed_picks) THEN 'rel_only'
                ELSE 'no_picks'
           END AS fate
    FROM keyed_rows
)
GROUP BY feed, fate
