-- Every feed row with the verdict that screening gives it.
WITH faults AS (
    SELECT feed, match_id, detail, cells,
           [nullif(trim(cells ->> name, ' '), '') FOR name IN CASE feed
               WHEN 'picks' THEN ['team_1', 'team_2']
               WHEN 'players' THEN ['map_1', 'map_2', 'map_3'] END] AS names,
           CASE WHEN is_malformed THEN 'malformed'
                WHEN match_id IS NULL OR detail IS NULL THEN 'incomplete'
                WHEN feed = 'picks' AND regexp_matches(cells ->> 'event_id', '\d') IS NOT TRUE
                THEN 'incomplete'
                WHEN list_unique(names) < list_count(names) THEN 'invalid'
           END AS fault
    FROM keyed_rows
    LEFT JOIN (SELECT *, true AS is_malformed FROM malformed_rows) USING (feed, cells)
)
SELECT feed, cells,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN count(DISTINCT cells) OVER same_key > 1 THEN 'conflict'
            WHEN row_number() OVER same_key > 1 THEN 'repeat'
            ELSE 'kept'
       END AS verdict
FROM faults
WINDOW same_key AS (PARTITION BY feed, match_id, detail, fault)
