SELECT * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS('^(result|ct|t|map_wins|rank)_')) FROM played_maps)
    ON COLUMNS(*) INTO NAME column_name VALUE n_rows
)
WHERE n_rows > 0
